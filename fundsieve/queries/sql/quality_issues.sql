SELECT * FROM (
  SELECT 'Missing transaction_type' AS check_name, count(*) AS issue_count, 'High' AS severity
  FROM bank_transactions WHERE transaction_type IS NULL
  UNION ALL
  SELECT 'Non-positive transaction amounts', count(*), 'High'
  FROM bank_transactions WHERE amount_cad <= 0
  UNION ALL
  SELECT 'Future-dated transactions', count(*), 'Medium'
  FROM bank_transactions WHERE transaction_date > DATE '2025-01-01'
  UNION ALL
  SELECT 'Customers with zero transactions', count(*), 'Low' FROM ${inactive_customers}
)
WHERE issue_count > 0
