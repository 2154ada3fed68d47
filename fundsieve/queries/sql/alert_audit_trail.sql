WITH events AS (
  SELECT alert_id, status, assigned_to FROM aml_alerts
  UNION ALL BY NAME
  SELECT DISTINCT alert_id, status, assigned_to, update_id, changed_at FROM alert_updates
), filled AS (
  SELECT alert_id, update_id, changed_at,
         last_value(status IGNORE NULLS) OVER so_far AS new_status,
         last_value(assigned_to IGNORE NULLS) OVER so_far AS new_owner
  FROM events
  WINDOW so_far AS (PARTITION BY alert_id ORDER BY changed_at NULLS FIRST, update_id)
), versions AS (
  SELECT *
  FROM filled
  WINDOW so_far AS (PARTITION BY alert_id ORDER BY changed_at NULLS FIRST, update_id)
  QUALIFY update_id IS NULL
       OR new_status IS DISTINCT FROM lag(new_status) OVER so_far
       OR new_owner IS DISTINCT FROM lag(new_owner) OVER so_far
)
SELECT alert_id, (row_number() OVER in_time - 1)::INT AS version_no, transaction_id,
       new_status AS status, new_owner AS assigned_to, update_id,
       changed_at::TIMESTAMP AS valid_from, (lead(changed_at) OVER in_time)::TIMESTAMP AS valid_to
FROM versions JOIN aml_alerts USING (alert_id)
WINDOW in_time AS (PARTITION BY alert_id ORDER BY changed_at NULLS FIRST, update_id)
