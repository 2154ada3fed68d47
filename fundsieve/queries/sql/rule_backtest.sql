WITH replayed AS (
  SELECT coalesce(${rule_reason}, 'NONE') AS rule_reason, is_flagged,
         transaction_id IN (
           SELECT transaction_id FROM aml_alerts WHERE status = 'Escalated to FINTRAC'
         ) AS was_escalated,
         transaction_id IN (
           SELECT transaction_id FROM aml_alerts WHERE status = 'Closed - No Action'
         ) AS was_closed
  FROM bank_transactions
)
SELECT rule_reason, count(*) AS txn_count,
       count(*) FILTER (is_flagged) AS stored_flagged,
       count(*) FILTER (is_flagged IS NOT TRUE) AS stored_unflagged,
       count(*) FILTER (was_escalated) AS escalated,
       count(*) FILTER (was_closed AND NOT was_escalated) AS closed,
       escalated / nullif(escalated + closed, 0) AS escalated_share
FROM replayed
GROUP BY rule_reason
