WITH periods AS (SELECT 0 AS period, NULL::DATE AS first_day, NULL::DATE AS last_day)
SELECT * EXCLUDE (period) FROM ${scores_by_period}
