SELECT 'ALT-' || transaction_id AS alert_id, transaction_id, customer_id,
       transaction_date AS alert_date, flag_reason, amount_cad, 'Under Review' AS status
FROM bank_transactions
WHERE is_flagged
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY customer_id NULLS FIRST, transaction_date NULLS FIRST, transaction_type NULLS FIRST,
           channel NULLS FIRST, amount_cad NULLS FIRST, counterparty_country NULLS FIRST,
           flag_reason NULLS FIRST
) = 1
