WITH earlier AS (SELECT 0 AS kind, amount_cad AS value FROM bank_transactions),
     later AS (SELECT 0 AS kind, batch_id AS part, amount_cad AS value FROM incoming_batches)
SELECT part AS batch_id, bucket, lower_edge, baseline_count, current_count, baseline_share,
       current_share
FROM ${decile_buckets}
