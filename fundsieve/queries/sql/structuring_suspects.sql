SELECT customer_id, segment, risk_rating, count(*) AS near_threshold_txns,
       sum(amount_cad) AS total_amount, ${mean_amount} AS avg_amount,
       min(transaction_date) AS first_txn, max(transaction_date) AS last_txn
FROM bank_transactions JOIN bank_customers USING (customer_id)
WHERE ${is_structuring_hit}
GROUP BY ALL
HAVING count(*) >= 2
