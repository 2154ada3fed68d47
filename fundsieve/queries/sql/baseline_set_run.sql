SELECT count(*) AS n_records, avg(amount_cad) AS amount_mean, stddev_samp(amount_cad) AS amount_std,
       quantile_cont(amount_cad::DOUBLE, 0.5) AS amount_p50,
       quantile_cont(amount_cad::DOUBLE, 0.95) AS amount_p95,
       quantile_cont(amount_cad::DOUBLE, 0.99) AS amount_p99,
       avg(is_flagged::INT) AS flag_rate,
       avg((flag_reason IS NOT DISTINCT FROM 'STRUCTURING')::INT) AS structuring_rate,
       avg((flag_reason IS NOT DISTINCT FROM 'HIGH_RISK_JURISDICTION')::INT) AS hrc_rate
FROM bank_transactions
