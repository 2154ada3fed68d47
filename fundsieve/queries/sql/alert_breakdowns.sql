SELECT dimension, value, count(*) AS alert_count
FROM (SELECT 'status' AS dimension, status AS value FROM aml_alerts
      UNION ALL SELECT 'flag_reason', flag_reason FROM aml_alerts
      UNION ALL SELECT 'assigned_to', assigned_to FROM aml_alerts)
WHERE value IS NOT NULL
GROUP BY ALL
