SELECT customer_id, window_start, window_start + 6 AS window_end,
       count(DISTINCT transaction_id) AS txn_count
FROM (SELECT *, transaction_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM txn_feed)
WHERE customer_id IS NOT NULL
  AND make_timestamp(epoch_us(posted_at))::DATE - transaction_date BETWEEN 0 AND 30
GROUP BY customer_id, window_start
HAVING txn_count >= 5
