SELECT * FROM bank_customers
WHERE customer_id IN (SELECT customer_id FROM aml_alerts WHERE status = 'Under Review')
