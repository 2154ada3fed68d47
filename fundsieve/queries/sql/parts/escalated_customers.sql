SELECT customer_id, count(*) AS escalations, min(alert_date) AS first_escalated
FROM aml_alerts
WHERE status = 'Escalated to FINTRAC' AND customer_id IS NOT NULL
GROUP BY ALL
