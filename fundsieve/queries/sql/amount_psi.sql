SELECT batch_id, ${psi} AS psi, ${reading} AS reading,
       CASE WHEN psi > 0.3 THEN 'CRITICAL' WHEN psi >= 0.2 THEN 'WARNING' END AS severity
FROM ${psi_buckets}
GROUP BY batch_id
