SELECT ${transaction_month} AS month, count(*) AS total_txns,
       count(*) FILTER (is_flagged) AS total_flag_count, total_flag_count / total_txns AS flag_rate,
       sum(amount_cad) AS total_amount
FROM bank_transactions
WHERE transaction_date IS NOT NULL
GROUP BY month
