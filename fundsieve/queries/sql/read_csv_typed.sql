SELECT * REPLACE (
  nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
  nullif(transaction_type, '') AS transaction_type, nullif(channel, '') AS channel,
  nullif(counterparty_country, '') AS counterparty_country, nullif(flag_reason, '') AS flag_reason
)
FROM bank_transactions
