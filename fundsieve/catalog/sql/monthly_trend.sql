-- Monthly volume and flag rate per type, with a running count and a three-month rolling rate.
WITH months AS (
  SELECT trunc(transaction_date, 'month') AS month_start, transaction_type,
         count(*) AS txn_count,
         sum(amount_cad) AS total_amount,
         count_if(is_flagged) AS flagged_count,
         CAST(100BD * flagged_count / txn_count AS DECIMAL(5, 2)) AS flag_rate_pct
  FROM transactions
  GROUP BY month_start, transaction_type
)
SELECT date_format(month_start, 'yyyy-MM') AS month, * EXCEPT (month_start),
       sum(txn_count) OVER to_date AS cumulative_count,
       CAST(avg(flag_rate_pct) OVER last_three AS DECIMAL(5, 2)) AS rolling_3m_flag_rate
FROM months
WINDOW to_date AS (PARTITION BY transaction_type ORDER BY month_start),
       last_three AS (PARTITION BY transaction_type ORDER BY month_start ROWS 2 PRECEDING)
