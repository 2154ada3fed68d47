SELECT * FROM ${distribution_drift_alert} UNION ALL SELECT * FROM ${metric_drift_alerts}
