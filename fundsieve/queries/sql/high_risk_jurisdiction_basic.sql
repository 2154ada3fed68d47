SELECT customer_id, risk_rating, counterparty_country, txn_count,
       total_exposure_cad AS total_exposure, largest_single_txn AS largest_txn, already_flagged
FROM ${high_risk_jurisdiction}
