SELECT DISTINCT transfer_id, from_customer_id AS sender, to_customer_id AS receiver, transfer_date,
       amount_cad
FROM customer_transfers
WHERE amount_cad > 5000 AND from_customer_id <> to_customer_id
