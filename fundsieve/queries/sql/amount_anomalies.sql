WITH quartiles AS (
  SELECT transaction_type AS kind,
         quantile_cont(amount_cad::DOUBLE, 0.25)::DECIMAL(22, 4) AS q1,
         quantile_cont(amount_cad::DOUBLE, 0.75)::DECIMAL(22, 4) AS q3
  FROM bank_transactions
  GROUP BY ALL
)
SELECT transaction_id, customer_id, transaction_date, transaction_type, amount_cad, is_flagged,
       true AS is_anomaly
FROM bank_transactions JOIN quartiles ON transaction_type IS NOT DISTINCT FROM kind
WHERE amount_cad < q1 - 1.5 * (q3 - q1) OR amount_cad > q3 + 3 * (q3 - q1)
