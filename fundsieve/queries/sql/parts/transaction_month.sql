date_trunc('month', transaction_date)::DATE
