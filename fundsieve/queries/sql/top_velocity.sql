SELECT row_number() OVER (ORDER BY max_daily_burst DESC, customer_id) AS row_no, *
FROM ${velocity_analysis}
QUALIFY row_no <= 10
