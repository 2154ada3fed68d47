SELECT customer_id, transaction_date,
       count(*) OVER (
         PARTITION BY customer_id ORDER BY transaction_date
         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       ) + row_number() OVER (PARTITION BY customer_id, transaction_date) AS rolling_count
FROM bank_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
