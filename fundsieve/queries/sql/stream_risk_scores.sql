SELECT customer_id, total_txns, flagged_txns, hrc_txn_count, escalations, composite_risk_score,
       risk_tier
FROM ${customer_risk_scores}
WHERE total_txns > 0 OR customer_id IN (SELECT customer_id FROM aml_alerts)
