SELECT customer_id, segment, composite_risk_score, risk_tier, flagged_txns, escalations
FROM ${customer_risk_scores}
WHERE risk_tier = 'Critical' AND segment = 'Commercial' AND composite_risk_score >= 80
