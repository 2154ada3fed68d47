SELECT CASE WHEN amount_cad < 1000 THEN '< $1K'
            WHEN amount_cad < 5000 THEN '$1K–$5K'
            WHEN amount_cad < 9000 THEN '$5K–$9K'
            WHEN amount_cad < 9500 THEN '$9K–$9.5K'
            WHEN amount_cad < 10000 THEN '$9.5K–$9.999K ⚠'
            WHEN amount_cad = 10000 THEN '= $10K (Threshold)'
            WHEN amount_cad < 25000 THEN '$10K–$25K'
            ELSE '> $25K' END AS amount_band,
       count(*) AS txn_count, sum(amount_cad) AS total_amount,
       count(*) FILTER (amount_cad BETWEEN 9500 AND 9999.99) > 0 AS structuring_zone
FROM bank_transactions
WHERE ${is_cash}
GROUP BY ALL
