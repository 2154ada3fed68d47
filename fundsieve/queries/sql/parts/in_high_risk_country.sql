coalesce(counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria'), false)
