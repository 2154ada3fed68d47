-- How each analyst's queue divides among the statuses.
WITH queues AS (
  SELECT assigned_to, status,
         count(*) AS alert_count,
         count(amount_cad) AS amount_count,
         sum(amount_cad) AS total_amount
  FROM alerts
  GROUP BY ALL
)
SELECT assigned_to, status, alert_count,
       CAST(try_divide(total_amount, amount_count) AS DECIMAL(18, 2)) AS avg_amount,
       total_amount,
       CAST(100BD * alert_count / sum(alert_count) OVER analyst AS DECIMAL(4, 1))
         AS pct_of_analyst_queue
FROM queues
WINDOW analyst AS (PARTITION BY assigned_to)
