WITH changes AS (
  SELECT alert_id,
         last(status ORDER BY changed_at, update_id) FILTER (status IS NOT NULL) AS new_status,
         last(assigned_to ORDER BY changed_at, update_id) FILTER (assigned_to IS NOT NULL)
           AS new_owner,
         count(DISTINCT update_id) AS updates
  FROM alert_updates
  GROUP BY ALL
)
SELECT aml_alerts.* REPLACE (
         coalesce(new_status, status) AS status, coalesce(new_owner, assigned_to) AS assigned_to
       ),
       coalesce(updates, 0) AS update_count
FROM aml_alerts LEFT JOIN changes USING (alert_id)
