SELECT grouping(month, segment, counterparty_country) AS summed_over,
       month, segment, counterparty_country, count(*) AS txn_count, sum(amount_cad) AS total_amount,
       count(*) FILTER (is_flagged) AS flagged_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, ${transaction_month} AS month FROM bank_transactions)
LEFT JOIN bank_customers USING (customer_id)
GROUP BY CUBE (month, segment, counterparty_country)
HAVING count(*) > 0
