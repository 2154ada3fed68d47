WITH numbered AS (
  SELECT request_id,
         row_number() OVER (
           PARTITION BY request_id
           ORDER BY transaction_id, customer_id NULLS FIRST, transaction_date NULLS FIRST,
                    transaction_type NULLS FIRST, channel NULLS FIRST, amount_cad NULLS FIRST,
                    counterparty_country NULLS FIRST, is_flagged NULLS FIRST, flag_reason NULLS FIRST
         ) AS row_no,
         * EXCLUDE (request_id), ${in_high_risk_country} AS is_high_risk_jurisdiction
  FROM ${request_matches}
)
SELECT numbered.*
FROM numbered JOIN ${transaction_page_info} USING (request_id)
WHERE accepted AND (row_no - 1) // nullif(page_size, 0) = page_no
