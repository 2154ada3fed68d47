SELECT period AS as_of, customer_id, risk_rating, is_pep, total_txns, flagged_txns, hrc_txn_count,
       escalations, composite_risk_score, risk_tier
FROM ${month_end_scores}
WHERE period IN ('2024-03-31', '2024-06-30', '2024-09-30', '2024-12-31')
