SELECT row_number() OVER (ORDER BY txn_count DESC, customer_id) AS row_no, *
FROM ${detect_structuring}
QUALIFY row_no <= 5
