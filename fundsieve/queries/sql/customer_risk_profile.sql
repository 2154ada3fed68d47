SELECT * EXCLUDE (total_txns, flagged_txns, total_amount, hrc_txn_count, escalations)
FROM ${customer_risk_scores}
WHERE customer_id IN (SELECT customer_id FROM aml_alerts WHERE status = 'Under Review')
