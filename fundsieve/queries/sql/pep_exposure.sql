SELECT customer_id, segment, country_of_origin, risk_rating, count(*) AS total_transactions,
       sum(amount_cad) AS total_volume_cad, ${mean_amount} AS avg_transaction_cad,
       count(*) FILTER (is_flagged) AS flagged_count, max(amount_cad) AS largest_single_txn,
       count(DISTINCT counterparty_country) AS distinct_countries
FROM bank_customers JOIN bank_transactions USING (customer_id)
WHERE is_pep
GROUP BY ALL
