SELECT count(*) AS outliers, count(*) FILTER (is_flagged) AS flagged_outliers,
       (round(1000 * flagged_outliers / nullif(outliers, 0)) / 10)::DECIMAL(4, 1)
         AS flagged_outlier_pct
FROM ${amount_anomalies}
