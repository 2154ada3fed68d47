SELECT ${transaction_month} AS month, transaction_type, grouping(transaction_type) = 1 AS is_total,
       count(*) AS txn_count, sum(amount_cad) AS total_amount,
       count(*) FILTER (is_flagged) AS flag_count, flag_count / txn_count AS flag_rate
FROM bank_transactions
GROUP BY month, ROLLUP (transaction_type)
