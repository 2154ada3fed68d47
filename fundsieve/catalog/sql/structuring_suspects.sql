-- Known customers with repeated cash just under the reporting threshold.
WITH hits AS (
  SELECT customer_id,
         count(*) AS near_threshold_txns,
         sum(amount_cad) AS total_amount,
         min(transaction_date) AS first_txn,
         max(transaction_date) AS last_txn
  FROM transactions
  WHERE transaction_type IN ('Cash Deposit', 'Cash Withdrawal')
    AND amount_cad >= :threshold - :band AND amount_cad < :threshold
  GROUP BY customer_id
)
SELECT customer_id, segment, risk_rating, near_threshold_txns, total_amount,
       CAST(total_amount / near_threshold_txns AS DECIMAL(18, 2)) AS avg_amount,
       first_txn, last_txn
FROM hits JOIN customers USING (customer_id)
WHERE near_threshold_txns >= :min_hits
