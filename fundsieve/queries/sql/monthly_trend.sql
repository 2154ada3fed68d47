WITH months AS (
  SELECT strftime(transaction_date, '%Y-%m') AS month, transaction_type, count(*) AS txn_count,
         sum(amount_cad) AS total_amount, count(*) FILTER (is_flagged) AS flagged_count,
         (round(10000 * flagged_count / txn_count) / 100)::DECIMAL(5, 2) AS flag_rate_pct
  FROM bank_transactions
  GROUP BY month, transaction_type
)
SELECT *, sum(txn_count) OVER history::BIGINT AS cumulative_count,
       (round(avg((flag_rate_pct * 100)::INT) OVER (history ROWS 2 PRECEDING)) / 100)::DECIMAL(5, 2)
         AS rolling_3m_flag_rate
FROM months
WINDOW history AS (PARTITION BY transaction_type ORDER BY month NULLS FIRST)
