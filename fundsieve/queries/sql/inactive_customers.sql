SELECT customer_id FROM bank_customers EXCEPT SELECT customer_id FROM bank_transactions
