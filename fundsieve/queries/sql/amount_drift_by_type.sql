WITH amounts AS (
  SELECT transaction_type AS kind, ${transaction_month} AS part, amount_cad AS value
  FROM bank_transactions
), earlier AS (FROM amounts WHERE part BETWEEN '2024-01-01' AND '2024-06-01'),
   later AS (FROM amounts WHERE part BETWEEN '2024-07-01' AND '2024-12-01')
SELECT kind AS transaction_type, part AS month, baseline_rows AS baseline_count,
       current_rows AS txn_count, ${psi} AS psi, ${reading} AS reading
FROM ${decile_buckets}
GROUP BY kind, part, baseline_rows, current_rows
