SELECT alert_id, assigned_to,
       row_number() OVER (
         PARTITION BY assigned_to
         ORDER BY composite_risk_score DESC NULLS LAST, amount_cad DESC NULLS LAST, alert_id
       ) AS queue_position,
       customer_id, amount_cad, composite_risk_score
FROM aml_alerts LEFT JOIN ${customer_risk_scores} USING (customer_id)
WHERE status = 'Under Review'
