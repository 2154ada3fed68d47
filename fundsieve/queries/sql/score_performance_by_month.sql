WITH ranked AS (
  SELECT period + 1 AS month, status = 'Escalated to FINTRAC' AS was_escalated,
         rank() OVER (PARTITION BY period ORDER BY composite_risk_score)
           + (count(*) OVER (PARTITION BY period, composite_risk_score) - 1) / 2 AS mid_rank
  FROM aml_alerts a JOIN ${month_end_scores} s
    ON a.customer_id = s.customer_id AND period + 1 = date_trunc('month', alert_date)
  WHERE year(alert_date) = 2024 AND composite_risk_score IS NOT NULL
    AND status IN ('Escalated to FINTRAC', 'Closed - No Action')
)
SELECT month, count(*) FILTER (was_escalated) AS escalated,
       count(*) FILTER (NOT was_escalated) AS closed, closed / count(*) AS false_positive_rate,
       (sum(mid_rank) FILTER (was_escalated) - escalated * (escalated + 1) / 2)
         / nullif(escalated * closed, 0) AS auc
FROM ranked
GROUP BY month
