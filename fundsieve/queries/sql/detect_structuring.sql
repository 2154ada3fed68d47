SELECT customer_id, count(*) AS txn_count, sum(amount_cad) AS total_amount,
       ${mean_amount} AS avg_amount
FROM bank_transactions
WHERE ${is_structuring_hit} AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 2
