WITH totals AS (
  SELECT count(*) AS row_count,
         (SELECT sum(declared_rows)::BIGINT FROM batch_manifests) AS expected_rows,
         min(amount_cad) AS min_amount,
         count(*) FILTER (coalesce(transaction_date, '') = '') AS missing_dates
  FROM incoming_batches
)
SELECT *, coalesce(row_count = expected_rows, false) AS count_ok,
       coalesce(min_amount > 0, false) AS amounts_ok, missing_dates = 0 AS dates_ok,
       count_ok AND amounts_ok AND dates_ok AS released
FROM totals
