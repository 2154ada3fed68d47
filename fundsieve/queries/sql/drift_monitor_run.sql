SELECT batch_id, total_records, quality_passed, quality_score, quality_score_compat,
       count(*) FILTER (severity = 'CRITICAL')::INT AS critical_alerts,
       count(*) FILTER (severity = 'WARNING')::INT AS warning_alerts,
       quality_passed AND critical_alerts = 0 AS healthy,
       (SELECT count(*) FROM bank_transactions) AS baseline_records
FROM ${batch_quality_score} LEFT JOIN ${detect_drift} USING (batch_id)
GROUP BY batch_id, total_records, quality_passed, quality_score, quality_score_compat
