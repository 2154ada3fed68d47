SELECT transaction_id, customer_id, amount_cad,
       coalesce(amount_cad BETWEEN 9000 AND 9999.99, false) AS near_threshold,
       ${is_round_cash} AS round_cash,
       coalesce(${in_high_risk_country} AND amount_cad > 5000, false) AS high_risk_country
FROM bank_transactions
WHERE near_threshold OR round_cash OR high_risk_country
