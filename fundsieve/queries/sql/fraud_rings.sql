WITH RECURSIVE links AS (FROM ${large_links}), ties AS (
  SELECT sender, receiver FROM links UNION SELECT receiver, sender FROM links
), reaches(origin, customer_id) AS (
  SELECT sender, sender FROM ties
  UNION
  SELECT origin, receiver FROM reaches JOIN ties ON customer_id = sender WHERE origin < receiver
), members AS (
  SELECT customer_id, min(origin) AS ring_id FROM reaches GROUP BY ALL
), sent AS (
  SELECT sender AS customer_id, sum(amount_cad) AS amount FROM links GROUP BY ALL
)
SELECT customer_id, ring_id, count(*) OVER ring AS ring_size, sum(amount) OVER ring AS ring_amount,
       count(escalations) OVER ring AS escalated_members
FROM members LEFT JOIN sent USING (customer_id) LEFT JOIN ${escalated_customers} USING (customer_id)
WINDOW ring AS (PARTITION BY ring_id)
QUALIFY ring_size >= 3
