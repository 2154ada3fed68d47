transaction_type IN ('Cash Deposit', 'Cash Withdrawal')
