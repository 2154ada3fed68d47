SELECT * FROM bank_transactions WHERE amount_cad BETWEEN 9000 AND 9999.99
