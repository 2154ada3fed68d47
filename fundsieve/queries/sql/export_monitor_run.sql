WITH exports(batch_id, export_name) AS (VALUES (0, 'stored'), (1, 'incoming')), written AS (
  SELECT 0 AS batch_id, * REPLACE (transaction_date::TEXT AS transaction_date) FROM bank_transactions
  UNION ALL BY NAME
  SELECT * REPLACE (1 AS batch_id) FROM incoming_batches
), announced AS (
  SELECT 0 AS batch_id, count(*) AS declared_rows FROM bank_transactions
  UNION ALL
  SELECT 1, sum(declared_rows) FROM batch_manifests
)
FROM (
  WITH batch_manifests AS (FROM announced), incoming_batches AS (
    SELECT * REPLACE (
      nullif(transaction_id, '') AS transaction_id, nullif(transaction_type, '') AS transaction_type
    )
    FROM written
  ), checks AS (
    SELECT batch_id, count(*) FILTER (NOT passed)::INT AS failed,
           max(failed_count) FILTER (check_name = 'valid_dates') AS dates,
           max(failed_count) FILTER (check_name = 'no_duplicate_txn_ids') AS ids
    FROM ${batch_quality_checks}
    GROUP BY ALL
  ), drift AS (
    SELECT batch_id, psi, critical_alerts AS critical, warning_alerts AS warnings
    FROM ${stream_monitor}
    WHERE batch_id = 1
  )
  SELECT export_name, row_count AS total_records, expected_rows, count_ok, amounts_ok, dates_ok,
         released AS gate_passed, coalesce(failed, 0) AS failed_checks,
         coalesce(dates, 0) AS invalid_dates, coalesce(ids, 0) AS duplicate_ids, psi,
         coalesce(critical, 0) AS critical_alerts, coalesce(warnings, 0) AS warning_alerts,
         failed_checks + critical_alerts = 0 AS healthy
  FROM exports
  JOIN ${release_gate} USING (batch_id)
  LEFT JOIN checks USING (batch_id)
  LEFT JOIN drift USING (batch_id)
)
