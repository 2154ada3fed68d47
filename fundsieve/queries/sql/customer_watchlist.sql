WITH patterns AS (
  SELECT customer_id, risk_rating, is_pep,
         customer_id IN (SELECT customer_id FROM ${detect_structuring}) AS structuring,
         customer_id IN (SELECT customer_id FROM ${velocity_analysis}) AS high_velocity,
         EXISTS (FROM ${rule_high_risk_country} t WHERE t.customer_id = c.customer_id)
           AS high_risk_country,
         EXISTS (FROM ${rule_round_cash} t WHERE t.customer_id = c.customer_id) AS round_cash
  FROM bank_customers c
)
SELECT patterns.*,
       structuring::INT + high_velocity::INT + high_risk_country::INT + round_cash::INT
         AS pattern_count,
       count(alert_id) AS alert_count,
       count(*) FILTER (status = 'Escalated to FINTRAC') AS escalations
FROM patterns LEFT JOIN aml_alerts USING (customer_id)
WHERE pattern_count >= 2
GROUP BY ALL
