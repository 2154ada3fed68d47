SELECT assigned_to, status, count(*) AS alert_count, avg(amount_cad) AS avg_amount,
       sum(amount_cad) AS total_amount,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY assigned_to) AS pct_of_analyst_queue
FROM aml_alerts
GROUP BY assigned_to, status
