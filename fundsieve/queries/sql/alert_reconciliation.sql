WITH txns AS (
  SELECT transaction_id, count(*) AS txns, count(*) FILTER (is_flagged) AS flags
  FROM bank_transactions
  GROUP BY ALL
), alerts AS (
  SELECT transaction_id, count(*) AS alerts,
         count(*) FILTER (NOT EXISTS (
           FROM bank_transactions t
           WHERE t.transaction_id = a.transaction_id
             AND t.amount_cad IS NOT DISTINCT FROM a.amount_cad
         )) AS strays
  FROM aml_alerts a
  GROUP BY transaction_id
), findings AS (
  SELECT transaction_id,
         unnest([
           CASE WHEN flags > 0 AND alerts.alerts IS NULL THEN 'missing_alert' END,
           CASE WHEN txns.txns IS NULL THEN 'unknown_transaction' END,
           CASE WHEN flags = 0 AND alerts.alerts > 0 THEN 'not_flagged' END,
           CASE WHEN alerts.alerts > 1 THEN 'repeated_alert' END,
           CASE WHEN txns.txns > 0 AND strays > 0 THEN 'amount_mismatch' END
         ]) AS finding,
         coalesce(txns.txns, 0) AS txn_rows, coalesce(alerts.alerts, 0) AS alert_count
  FROM txns FULL JOIN alerts USING (transaction_id)
)
SELECT * FROM findings WHERE finding IS NOT NULL
