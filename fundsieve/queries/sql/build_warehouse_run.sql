WITH versions AS (
  SELECT customer_id, segment, risk_tier, period + 1 AS tier_since
  FROM ${month_end_scores}
  WHERE period < '2024-12-31'
  QUALIFY period = '2023-12-31'
       OR risk_tier IS DISTINCT FROM lag(risk_tier) OVER (PARTITION BY customer_id ORDER BY period)
), alerted AS (
  SELECT transaction_id, count(*) AS alerts, bool_or(status = 'Escalated to FINTRAC') AS escalated
  FROM aml_alerts
  GROUP BY ALL
), facts AS (
  SELECT DISTINCT ON (transaction_id) *, count(*) OVER (PARTITION BY transaction_id) AS source_rows
  FROM bank_transactions
  ORDER BY ALL NULLS FIRST
)
SELECT f.*, coalesce(alerts, 0) AS alert_count, coalesce(escalated, false) AS escalated,
       segment, risk_tier, tier_since
FROM facts f
LEFT JOIN alerted USING (transaction_id)
LEFT JOIN versions v ON v.customer_id = f.customer_id AND tier_since <= transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY tier_since DESC) = 1
