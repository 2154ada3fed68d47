SELECT period AS month_end, previous_tier, risk_tier, count(*) AS customer_count
FROM (SELECT *, lag(risk_tier) OVER (PARTITION BY customer_id ORDER BY period) AS previous_tier
      FROM ${month_end_scores})
WHERE period > DATE '2024-01-31' AND risk_tier IS NOT NULL
GROUP BY ALL
