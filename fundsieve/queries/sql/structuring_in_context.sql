WITH hits AS (
  SELECT *, count(transaction_date) OVER (
           PARTITION BY customer_id ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING
         ) AS in_week
  FROM bank_transactions
  WHERE ${is_structuring_hit}
)
SELECT customer_id, segment, monthly_income_est, count(*) AS near_threshold_txns,
       sum(amount_cad) AS total_amount, max(in_week) AS max_in_7_days,
       max(in_week) >= 2 AS clustered,
       CASE WHEN monthly_income_est > 0 THEN total_amount / monthly_income_est END AS income_multiple
FROM hits JOIN bank_customers USING (customer_id)
GROUP BY customer_id, segment, monthly_income_est
HAVING count(*) >= 2
