SELECT * EXCLUDE (
  score_base, score_pep, score_behaviour, score_jurisdiction, score_escalations,
  composite_risk_score, risk_tier
)
FROM ${customer_risk_scores}
