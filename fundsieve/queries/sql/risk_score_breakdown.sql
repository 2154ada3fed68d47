WITH totals AS (
  SELECT *, coalesce(score_base, 10) AS base, 300 * flagged_txns / greatest(total_txns, 1) AS share,
         least(10 * (base + score_pep + score_jurisdiction + score_escalations) + share, 1000)
           AS tenths
  FROM ${customer_risk_scores}
)
SELECT customer_id, (round(tenths) / 10)::DECIMAL(4, 1) AS composite_risk_score,
       CASE WHEN tenths >= 750 THEN 'Critical' WHEN tenths >= 500 THEN 'High'
            WHEN tenths >= 250 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       flagged_txns, escalations,
       {base: base, pep: score_pep, behaviour: (round(share) / 10)::DECIMAL(4, 1),
        jurisdiction: score_jurisdiction, escalations: score_escalations} AS score_breakdown
FROM totals
