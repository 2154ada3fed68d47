WITH exported AS (SELECT * FROM ${read_csv_typed}), tiers AS (
  SELECT count(*) FILTER (risk_tier = 'Low') AS low_customers,
         count(*) FILTER (risk_tier = 'Medium') AS medium_customers,
         count(*) FILTER (risk_tier = 'High') AS high_customers,
         count(*) FILTER (risk_tier = 'Critical') AS critical_customers,
         count(*) FILTER (risk_tier IS NULL) AS unscored_customers
  FROM ${customer_risk_scores}
)
SELECT *
FROM (WITH bank_transactions AS (FROM exported) FROM ${anomaly_rule_overlap})
POSITIONAL JOIN ${monthly_flag_summary}
POSITIONAL JOIN tiers
POSITIONAL JOIN ${structuring_zone_count}
