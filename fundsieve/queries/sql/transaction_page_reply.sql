WITH calls(call_name) AS (VALUES ('default'), ('flagged')), matches AS (
  SELECT 'default' AS call_name, * FROM bank_transactions
  UNION ALL
  SELECT 'flagged', * FROM bank_transactions WHERE is_flagged AND amount_cad >= 5000
), totals AS (
  SELECT call_name, count(transaction_id) AS total
  FROM calls LEFT JOIN matches USING (call_name)
  GROUP BY ALL
), pages AS (
  SELECT row_number() OVER (
           PARTITION BY call_name
           ORDER BY transaction_id, customer_id NULLS FIRST, transaction_date NULLS FIRST,
                    transaction_type NULLS FIRST, channel NULLS FIRST, amount_cad NULLS FIRST,
                    counterparty_country NULLS FIRST, is_flagged NULLS FIRST, flag_reason NULLS FIRST
         ) AS row_no,
         *, ${in_high_risk_country} AS is_high_risk_jurisdiction
  FROM matches
  QUALIFY row_no <= 25
)
SELECT call_name, 0 AS page_no, 25 AS page_size, total, (total + 24) // 25 AS total_pages,
       pages.* EXCLUDE (call_name)
FROM totals LEFT JOIN pages USING (call_name)
