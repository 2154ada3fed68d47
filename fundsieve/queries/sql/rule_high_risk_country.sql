SELECT * FROM bank_transactions
WHERE counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria') AND amount_cad > 5000
