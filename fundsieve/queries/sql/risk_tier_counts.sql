SELECT risk_tier, count(*) AS customer_count FROM ${customer_risk_scores} GROUP BY ALL
