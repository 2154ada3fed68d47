WITH delivered AS (
  SELECT batch_id, count(*) AS arrived, min(amount_cad) AS min_amount,
         count(*) FILTER (coalesce(transaction_date, '') = '') AS undated
  FROM incoming_batches
  GROUP BY ALL
), declared AS (
  SELECT batch_id, sum(declared_rows)::BIGINT AS expected_rows FROM batch_manifests GROUP BY ALL
)
SELECT batch_id, coalesce(arrived, 0) AS row_count, expected_rows, min_amount,
       coalesce(undated, 0) AS missing_dates, coalesce(row_count = expected_rows, false) AS count_ok,
       coalesce(min_amount > 0, false) AS amounts_ok, missing_dates = 0 AS dates_ok,
       count_ok AND amounts_ok AND dates_ok AS released
FROM delivered FULL JOIN declared USING (batch_id)
