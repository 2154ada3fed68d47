SELECT DISTINCT customer_id, transaction_date AS window_end,
       count(*) OVER week AS deposit_count,
       sum(amount_cad) OVER week AS total_amount,
       max(amount_cad) OVER week AS largest_deposit
FROM bank_transactions
WHERE transaction_type = 'Cash Deposit' AND amount_cad > 0 AND amount_cad < 10000
  AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW week AS (PARTITION BY customer_id ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING)
QUALIFY total_amount >= 10000
