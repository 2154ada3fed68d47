-- The activity of politically exposed customers, for enhanced due diligence.
-- Only their transactions are summed. The null-safe match keeps that sum from relying on the
-- join's partitions, which leaves Spark free to split the partition of a very busy customer.
WITH peps AS (
  SELECT customer_id AS pep_id FROM customers WHERE is_pep
), by_country AS (
  SELECT customer_id, counterparty_country,
         count(*) AS txns,
         count(amount_cad) AS amounts,
         sum(amount_cad) AS volume,
         count_if(is_flagged) AS flags,
         max(amount_cad) AS largest
  FROM transactions LEFT SEMI JOIN peps ON customer_id <=> pep_id
  GROUP BY ALL
)
SELECT customer_id, segment, country_of_origin, risk_rating,
       sum(txns) AS total_transactions,
       CAST(sum(volume) AS DECIMAL(28, 2)) AS total_volume_cad,
       CAST(try_divide(total_volume_cad, sum(amounts)) AS DECIMAL(18, 2)) AS avg_transaction_cad,
       sum(flags) AS flagged_count,
       max(largest) AS largest_single_txn,
       count(counterparty_country) AS distinct_countries
FROM by_country JOIN customers USING (customer_id)
WHERE is_pep
GROUP BY customer_id, segment, country_of_origin, risk_rating
