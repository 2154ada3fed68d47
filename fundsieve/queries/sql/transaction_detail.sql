SELECT DISTINCT ON (transaction_id) *, ${in_high_risk_country} AS is_high_risk_jurisdiction
FROM bank_transactions
WHERE transaction_id IN (SELECT transaction_id FROM aml_alerts WHERE status = 'Under Review')
ORDER BY ALL NULLS FIRST
