SELECT row_number() OVER (ORDER BY near_threshold_txns DESC, total_amount DESC, customer_id) AS row_no,
       *
FROM ${structuring_suspects}
QUALIFY row_no <= 8
