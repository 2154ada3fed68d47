-- Ten rows per `kind` and `part` of a table `later`, between the deciles of that `kind` in a table
-- `earlier`. Both hold their numbers in `value`.
WITH deciles AS (
  SELECT kind, quantile_cont(value::DOUBLE, ${deciles})::DECIMAL(19, 3)[] AS edges,
         count(value) AS baseline_rows
  FROM earlier
  GROUP BY kind
  HAVING baseline_rows > 0
), baseline_counts AS (
  SELECT kind, len([edge FOR edge IN edges IF edge <= value]) AS bucket, count(value) AS in_baseline
  FROM earlier JOIN deciles USING (kind)
  GROUP BY kind, bucket
), current_counts AS (
  SELECT kind, part, len([edge FOR edge IN edges IF edge <= value]) AS bucket,
         count(value) AS in_current
  FROM later JOIN deciles USING (kind)
  GROUP BY kind, part, bucket
), buckets AS (
  SELECT *, unnest(range(10)) AS bucket
  FROM (SELECT kind, part, count(*) AS current_rows FROM later GROUP BY ALL)
  JOIN deciles USING (kind)
)
SELECT kind, part, bucket, edges[bucket] AS lower_edge, baseline_rows, current_rows,
       coalesce(in_baseline, 0) AS baseline_count, coalesce(in_current, 0) AS current_count,
       if(baseline_count = 0, 0.0001, baseline_count / baseline_rows) AS baseline_share,
       if(current_count = 0, 0.0001, current_count / current_rows) AS current_share
FROM buckets
LEFT JOIN baseline_counts USING (kind, bucket)
LEFT JOIN current_counts USING (kind, part, bucket)
