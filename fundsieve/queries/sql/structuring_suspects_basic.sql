SELECT * REPLACE (total_amount / near_threshold_txns AS avg_amount) FROM ${structuring_suspects}
