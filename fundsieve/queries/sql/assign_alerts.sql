SELECT * REPLACE (${analyst} AS assigned_to) FROM aml_alerts
