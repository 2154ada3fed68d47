SELECT DISTINCT 'ALT-' || transaction_id AS alert_id, transaction_id, customer_id,
       transaction_date AS alert_date, flag_reason, amount_cad, 'Under Review' AS status,
       ${analyst} AS assigned_to
FROM ${flag_transactions}
WHERE is_flagged
