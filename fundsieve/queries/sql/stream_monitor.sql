SELECT batch_id, total_records, 5 - quality_score // 20 AS failed_checks, psi, critical_alerts,
       warning_alerts, healthy
FROM ${drift_monitor_run} LEFT JOIN ${amount_psi} USING (batch_id)
