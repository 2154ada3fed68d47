SELECT assigned_to, status, count(*) AS alert_count, ${mean_amount} AS avg_amount,
       sum(amount_cad) AS total_amount,
       (round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY assigned_to)) / 10)::DECIMAL(4, 1)
         AS pct_of_analyst_queue
FROM aml_alerts
GROUP BY assigned_to, status
