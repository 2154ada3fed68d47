SELECT * EXCLUDE (channel),
       if(amount_cad < 0, '-$', '$') || format('{:,}', floor(abs(amount_cad))::BIGINT)
         || right(amount_cad::TEXT, 3) AS amount_text,
       CASE flag_reason WHEN 'STRUCTURING' THEN 'flag-red'
                        WHEN 'HIGH_RISK_JURISDICTION' THEN 'flag-orange'
                        WHEN 'ROUND_AMOUNT_CASH' THEN 'flag-yellow' ELSE '' END AS flag_class
FROM bank_transactions
