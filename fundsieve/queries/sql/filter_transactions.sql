SELECT * FROM bank_transactions
WHERE is_flagged AND amount_cad >= 5000 AND transaction_type = 'Wire Transfer'
  AND transaction_date BETWEEN '2024-04-01' AND '2024-09-30'
  AND customer_id IN (SELECT customer_id FROM ${customer_risk_scores} WHERE risk_tier = 'Critical')
