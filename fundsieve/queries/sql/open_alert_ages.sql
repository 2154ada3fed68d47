SELECT assigned_to,
       CASE WHEN age BETWEEN 0 AND 7 THEN '0-7' WHEN age BETWEEN 8 AND 30 THEN '8-30'
            WHEN age BETWEEN 31 AND 90 THEN '31-90' WHEN age > 90 THEN '91+'
            ELSE 'unknown' END AS age_band,
       count(*) AS alert_count, sum(amount_cad) AS total_amount,
       count(*) FILTER (amount_cad > 10000) AS high_value_alerts,
       max(age) FILTER (age >= 0) AS oldest_days
FROM (SELECT *, DATE '2025-01-01' - alert_date AS age FROM aml_alerts)
WHERE status = 'Under Review'
GROUP BY ALL
