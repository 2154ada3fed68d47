SELECT customer_id, max(rolling_count) AS max_daily_burst, count(*) AS high_velocity_days
FROM ${rolling_txn_count}
WHERE rolling_count >= 5
GROUP BY ALL
