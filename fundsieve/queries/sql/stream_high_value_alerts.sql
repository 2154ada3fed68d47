SELECT DISTINCT transaction_id, customer_id, transaction_date, amount_cad, composite_risk_score,
       risk_tier
FROM txn_feed LEFT JOIN ${customer_risk_scores} USING (customer_id)
WHERE amount_cad > 10000
