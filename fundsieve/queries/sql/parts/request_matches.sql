SELECT request_id, t.*
FROM screen_requests r JOIN bank_transactions t
  ON (date_from IS NULL OR transaction_date >= date_from)
 AND (date_to IS NULL OR transaction_date <= date_to)
 AND (min_amount IS NULL OR amount_cad >= min_amount)
 AND (flagged_only IS NOT TRUE OR is_flagged)
 AND (coalesce(r.transaction_type, 'All') = 'All' OR r.transaction_type = t.transaction_type)
