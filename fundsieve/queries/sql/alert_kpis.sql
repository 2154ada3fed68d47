SELECT count(*) AS total_alerts,
       (round(1000 * count(*) FILTER (status = 'Escalated to FINTRAC') / greatest(count(*), 1)) / 10)
         ::DECIMAL(4, 1) AS escalation_rate_pct,
       ${mean_amount} AS avg_alert_amount_cad,
       count(*) FILTER (amount_cad > 10000) AS high_value_alerts
FROM aml_alerts
