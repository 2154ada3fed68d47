WITH split AS (
  SELECT line_id, raw_line,
         regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS written
  FROM csv_lines
  WHERE line_no <> 1
), checked AS (
  SELECT line_id,
         [nullif(if(w LIKE '"%', replace(w[2:-2], '""', '"'), w), '') FOR w IN written] AS f,
         CASE WHEN len(written) <> 9 OR array_to_string(written, ',') <> raw_line THEN 'malformed'
              WHEN f[1] IS NULL THEN 'missing_id'
              WHEN (length(f[3]) = 10 AND try_cast(f[3] AS DATE)::TEXT = f[3]) IS NOT TRUE
                THEN 'bad_date'
              WHEN (regexp_full_match(f[6], '[0-9]{1,16}(\.[0-9]{1,2})?')
                    AND try_cast(f[6] AS DECIMAL(18, 2)) > 0) IS NOT TRUE THEN 'bad_amount'
              WHEN f[4] IS NULL THEN 'missing_type' END AS fault
  FROM split
), judged AS (
  SELECT line_id, f,
         coalesce(fault, if(line_id = min(line_id) OVER (PARTITION BY fault, f[1]), 'loaded', 'duplicate'))
           AS outcome
  FROM checked
)
SELECT line_id, outcome, f[1] AS transaction_id, f[2] AS customer_id, f[3]::DATE AS transaction_date,
       f[4] AS transaction_type, f[5] AS channel, f[6]::DECIMAL(18, 2) AS amount_cad,
       f[7] AS counterparty_country,
       CASE lower(f[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_flagged,
       f[9] AS flag_reason
FROM (SELECT line_id, outcome, CASE WHEN outcome = 'loaded' THEN f END AS f FROM judged)
