SELECT * FROM ${alert_kpis}
