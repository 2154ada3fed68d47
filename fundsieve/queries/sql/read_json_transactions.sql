SELECT asset_id, record_no, unnest(from_json(record, '{
  "transaction_id": "TEXT", "customer_id": "TEXT", "transaction_date": "DATE",
  "transaction_type": "TEXT", "channel": "TEXT", "amount_cad": "DECIMAL(18, 2)",
  "counterparty_country": "TEXT", "is_flagged": "BOOLEAN", "flag_reason": "TEXT"
}'))
FROM ${json_records}
WHERE dataset = 'transactions'
