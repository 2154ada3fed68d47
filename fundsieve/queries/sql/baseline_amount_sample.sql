SELECT row_number() OVER (ORDER BY transaction_id, amount_cad) AS row_no, transaction_id, amount_cad
FROM bank_transactions
WHERE amount_cad IS NOT NULL
QUALIFY row_no <= 500
