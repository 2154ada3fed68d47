-- Every customer scored once per row of a table `periods`; a null bound lets undated rows in too.
WITH activity AS (
  SELECT period, customer_id, count(*) AS txns, count(*) FILTER (is_flagged) AS flags,
         sum(amount_cad) AS amount, count(*) FILTER (${in_high_risk_country}) AS high_risk
  FROM bank_transactions
  JOIN periods ON last_day IS NULL OR transaction_date BETWEEN first_day AND last_day
  GROUP BY ALL
), escalated AS (
  SELECT period, customer_id, count(*) AS alerts
  FROM aml_alerts JOIN periods ON last_day IS NULL OR alert_date BETWEEN first_day AND last_day
  WHERE status = 'Escalated to FINTRAC'
  GROUP BY ALL
), components AS (
  SELECT c.*, coalesce(txns, 0) AS total_txns, coalesce(flags, 0) AS flagged_txns,
         coalesce(amount, 0) AS total_amount, coalesce(high_risk, 0) AS hrc_txn_count,
         coalesce(alerts, 0) AS escalations,
         CASE risk_rating WHEN 'Low' THEN 10 WHEN 'Medium' THEN 40 WHEN 'High' THEN 70 END
           AS score_base,
         CASE WHEN is_pep THEN 20 ELSE 0 END AS score_pep,
         30 * flagged_txns / greatest(total_txns, 1) AS score_behaviour,
         least(3 * hrc_txn_count, 15)::INT AS score_jurisdiction,
         least(10 * escalations, 20)::INT AS score_escalations
  FROM (SELECT unnest((SELECT list(period) FROM periods)) AS period, * FROM bank_customers) c
  LEFT JOIN activity USING (period, customer_id)
  LEFT JOIN escalated USING (period, customer_id)
), totals AS (
  SELECT *, 10 * (score_base + score_pep + score_jurisdiction + score_escalations)
            + round_even(300 * flagged_txns / greatest(total_txns, 1), 0) AS tenths
  FROM components
)
SELECT * EXCLUDE (tenths),
       (CASE WHEN tenths > 1000 THEN 1000 ELSE tenths END / 10)::DECIMAL(4, 1)
         AS composite_risk_score,
       CASE WHEN tenths <= 250 THEN 'Low' WHEN tenths <= 500 THEN 'Medium'
            WHEN tenths <= 750 THEN 'High' WHEN tenths > 750 THEN 'Critical' END AS risk_tier
FROM totals
