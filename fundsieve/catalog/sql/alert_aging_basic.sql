-- Analysts' queues with the mean amount and the share left unrounded.
WITH queues AS (
  SELECT assigned_to, status,
         count(*) AS alert_count,
         try_divide(CAST(sum(amount_cad) AS DOUBLE), count(amount_cad)) AS avg_amount,
         sum(amount_cad) AS total_amount
  FROM alerts
  GROUP BY ALL
)
SELECT *, 100D * alert_count / sum(alert_count) OVER analyst AS pct_of_analyst_queue
FROM queues
WINDOW analyst AS (PARTITION BY assigned_to)
