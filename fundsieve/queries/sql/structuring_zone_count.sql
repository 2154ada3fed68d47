SELECT count(*) AS structuring_zone_txns FROM bank_transactions WHERE ${is_structuring_hit}
