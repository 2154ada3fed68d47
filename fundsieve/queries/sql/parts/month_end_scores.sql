-- Every customer scored at each month end from December 2023 to December 2024.
WITH periods AS (
  SELECT start::DATE - 1 AS period, DATE '-infinity' AS first_day, period AS last_day
  FROM generate_series(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) months(start)
)
SELECT * FROM ${scores_by_period}
