SELECT * FROM bank_transactions
WHERE transaction_type IN ('Cash Deposit', 'Cash Withdrawal')
  AND amount_cad IN (5000, 10000, 15000, 20000, 25000, 50000)
