WITH periods(period, first_day, last_day) AS (
  VALUES (1, DATE '2024-01-01', DATE '2024-06-30'), (2, DATE '2024-07-01', DATE '2024-12-31')
), scores AS (
  SELECT 0 AS kind, period AS part, composite_risk_score AS value
  FROM ${scores_by_period}
  WHERE composite_risk_score IS NOT NULL
), earlier AS (FROM scores WHERE part = 1), later AS (FROM scores WHERE part = 2)
SELECT baseline_rows AS scored_customers, (SELECT avg(value) FROM earlier) AS mean_before,
       (SELECT avg(value) FROM later) AS mean_after, ${psi} AS psi, ${reading} AS reading
FROM ${decile_buckets}
GROUP BY baseline_rows
