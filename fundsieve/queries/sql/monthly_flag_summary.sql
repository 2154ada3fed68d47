SELECT first(month ORDER BY total_flag_count DESC, month) AS peak_month,
       max(total_flag_count) AS peak_flags,
       (100 * avg(flag_rate))::DECIMAL(15, 10)::DECIMAL(5, 2) AS avg_monthly_flag_rate_pct
FROM ${monthly_totals}
