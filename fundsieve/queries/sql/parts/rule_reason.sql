CASE WHEN ${is_round_cash} THEN 'ROUND_AMOUNT_CASH'
     WHEN amount_cad BETWEEN 9000 AND 9999.99 THEN 'STRUCTURING'
     WHEN ${in_high_risk_country} AND amount_cad > 5000 THEN 'HIGH_RISK_JURISDICTION' END
