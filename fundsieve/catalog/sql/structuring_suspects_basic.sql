-- Structuring suspects with the mean amount left unrounded.
SELECT customer_id, segment, risk_rating, near_threshold_txns, total_amount,
       CAST(total_amount AS DOUBLE) / near_threshold_txns AS avg_amount,
       first_txn, last_txn
FROM full_form
