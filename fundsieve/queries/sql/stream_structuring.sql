SELECT customer_id, count(*) AS txn_count, sum(amount_cad) AS total_amount,
       ${mean_amount} AS avg_amount, min(transaction_date) AS first_txn,
       max(transaction_date) AS last_txn
FROM (SELECT DISTINCT * FROM txn_feed)
WHERE ${is_structuring_hit} AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 2
