['Analyst A', 'Analyst B', 'Analyst C'][1 + ('0x' || left(md5(transaction_id), 8))::BIGINT % 3]
