SELECT count(*) AS total_issues, count(*) FILTER (severity = 'High') AS high_severity,
       (100 - 12.5 * count(*))::DECIMAL(4, 1) AS data_quality_score
FROM ${quality_issues}
