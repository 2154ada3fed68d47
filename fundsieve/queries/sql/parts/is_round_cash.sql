coalesce(${is_cash} AND amount_cad IN (5000, 10000, 15000, 20000, 25000, 50000), false)
