WITH kept AS (
  SELECT *, min(amount_cad::DECIMAL(22, 2)) OVER () AS low, max(amount_cad) OVER () - low AS span
  FROM bank_transactions
  WHERE amount_cad < (
    SELECT quantile_cont(amount_cad::DOUBLE, 0.99)::DECIMAL(22, 4) FROM bank_transactions
  )
), binned AS (
  SELECT *, CASE WHEN span = 0 THEN 1
                 ELSE least(1 + (5000 * (amount_cad - low))::HUGEINT // (100 * span)::HUGEINT, 50)
            END::INT AS bin
  FROM kept
)
SELECT transaction_type, is_flagged, bin, low + (bin - 1) * span * 0.02 AS bin_low,
       low + bin * span * 0.02 AS bin_high, count(*) AS txn_count
FROM binned
GROUP BY ALL
