WITH RECURSIVE arrivals(customer_id, day, is_source) AS (
  SELECT customer_id, first_escalated, true
  FROM ${escalated_customers}
  WHERE first_escalated IS NOT NULL
  UNION
  SELECT receiver, transfer_date, false
  FROM arrivals JOIN ${large_links} ON customer_id = sender AND day <= transfer_date
)
SELECT customer_id, min(day) AS reached_on, bool_or(is_source) AS is_source
FROM arrivals
GROUP BY customer_id
