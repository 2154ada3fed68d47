${is_cash} AND amount_cad BETWEEN 9500 AND 9999.99
