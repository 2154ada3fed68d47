SELECT batch_id, total_records, count(*) FILTER (NOT passed)::INT AS failed_checks,
       bool_and(passed) AS quality_passed, 20 * (5 - failed_checks) AS quality_score,
       25 * (5 - failed_checks) AS quality_score_compat
FROM ${batch_quality_checks}
JOIN (SELECT batch_id, count(*) AS total_records FROM incoming_batches GROUP BY ALL) USING (batch_id)
GROUP BY batch_id, total_records
