WITH settings AS (
  SELECT detector, width, unnest(min_counts) AS min_count
  FROM (SELECT 'structuring' AS detector, unnest([250, 500, 1000]) AS width, [2, 3, 5] AS min_counts
        UNION ALL
        SELECT 'velocity', unnest([3, 7, 14]), [5, 10, 20])
), measured AS (
  SELECT 'structuring' AS detector, width, customer_id, count(*) AS txns
  FROM (SELECT *, unnest([250, 500, 1000]) AS width FROM bank_transactions)
  WHERE ${is_cash} AND amount_cad >= 10000 - width AND amount_cad < 10000
  GROUP BY ALL
  UNION
  SELECT 'velocity', width, customer_id, count(transaction_date) OVER (
           PARTITION BY width, customer_id ORDER BY transaction_date - DATE '1970-01-01'
           RANGE width - 1 PRECEDING
         )
  FROM (SELECT *, unnest([3, 7, 14]) AS width FROM bank_transactions)
)
SELECT detector, width, min_count,
       count(DISTINCT customer_id) FILTER (txns >= min_count) AS raised_customers,
       count(DISTINCT customer_id) FILTER (txns >= min_count AND escalations > 0)
         AS escalated_customers
FROM settings
LEFT JOIN measured USING (detector, width)
LEFT JOIN ${escalated_customers} USING (customer_id)
GROUP BY ALL
