SELECT row_number() OVER (ORDER BY composite_risk_score DESC, customer_id) AS row_no,
       customer_id, segment, composite_risk_score, risk_tier, flagged_txns, escalations
FROM ${customer_risk_scores}
WHERE composite_risk_score > 75
QUALIFY row_no <= 10
