WITH requests AS (
  SELECT request_id, coalesce(page_no, 0) AS page_no, least(coalesce(page_size, 25), 100) AS page_size
  FROM screen_requests
)
SELECT request_id, page_no >= 0 AND page_size >= 1 AS accepted, page_no, page_size,
       CASE WHEN accepted THEN count(transaction_id) END AS total,
       ceil(total / page_size)::BIGINT AS total_pages
FROM requests LEFT JOIN ${request_matches} USING (request_id)
GROUP BY request_id, page_no, page_size
