WITH pooled AS (
  SELECT NULL AS batch_id, amount_cad, is_flagged, flag_reason FROM bank_transactions
  UNION ALL
  SELECT batch_id, amount_cad, is_flagged, flag_reason FROM incoming_batches
), ratios AS (
  SELECT batch_id, 'flag_rate' AS metric, 'Alert flag rate' AS title, 5 AS limit_pct,
         count(*) FILTER (is_flagged)::HUGEINT AS part, count(is_flagged)::HUGEINT AS whole
  FROM pooled GROUP BY batch_id
  UNION ALL
  SELECT batch_id, 'structuring_rate', 'Structuring detection rate', 30,
         count(*) FILTER (flag_reason = 'STRUCTURING'), count(*)
  FROM pooled GROUP BY batch_id
  UNION ALL
  SELECT batch_id, 'amount_mean', 'Mean transaction amount', 20,
         (100 * sum(amount_cad))::HUGEINT, 100 * count(amount_cad)
  FROM pooled GROUP BY batch_id
), changes AS (
  SELECT now.batch_id, metric, now.title, now.limit_pct, base.part * now.whole AS expected,
         100 * abs(now.part * base.whole - expected) AS gap,
         (round(10000 * base.part / base.whole) / 10000)::DECIMAL(20, 4) AS baseline_value,
         (round(10000 * now.part / now.whole) / 10000)::DECIMAL(20, 4) AS current_value
  FROM ratios now JOIN ratios base USING (metric)
  WHERE now.batch_id IS NOT NULL AND base.batch_id IS NULL AND base.part > 0 AND now.whole > 0
)
SELECT batch_id, metric, if(gap > 2 * limit_pct * expected, 'CRITICAL', 'WARNING') AS severity,
       baseline_value, current_value, (round(10 * gap / expected) / 10)::DECIMAL(28, 1) AS pct_change,
       concat(title, ' changed by ', pct_change, '% (threshold: ', limit_pct, '%). Baseline: ',
              baseline_value, ' → Current: ', current_value, '.') AS message
FROM changes
WHERE gap >= limit_pct * expected
