SELECT place // 50 AS page_no, (place % 50 + 1)::INT AS row_no, * EXCLUDE (place)
FROM (SELECT *, row_number() OVER (ORDER BY alert_id) - 1 AS place
      FROM aml_alerts
      WHERE status = 'Under Review' AND flag_reason = 'STRUCTURING')
