SELECT risk_tier, segment, count(*) AS customer_count, avg(composite_risk_score) AS avg_score,
       avg(flagged_txns) AS avg_flagged,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS segment_share
FROM ${customer_risk_scores}
GROUP BY risk_tier, segment
