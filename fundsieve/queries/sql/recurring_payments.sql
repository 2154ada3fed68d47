WITH RECURSIVE payments AS (
  SELECT DISTINCT customer_id, transaction_type, transaction_date AS day, amount_cad AS amount,
         ${is_structuring_hit}::INT AS hit
  FROM bank_transactions
  WHERE customer_id IS NOT NULL AND transaction_type IS NOT NULL AND day IS NOT NULL AND amount > 0
), steps AS (
  SELECT customer_id, transaction_type, a.day, a.amount, a.hit,
         b.day AS next_day, b.amount AS next_amount, b.hit AS next_hit,
         CASE WHEN b.day - a.day BETWEEN 6 AND 8 THEN 'weekly'
              WHEN b.day - a.day BETWEEN 13 AND 15 THEN 'fortnightly'
              WHEN b.day - a.day BETWEEN 28 AND 31 THEN 'monthly' END AS cadence
  FROM payments a JOIN payments b USING (customer_id, transaction_type)
  WHERE b.day > a.day AND abs(b.amount - a.amount)::DECIMAL(28, 2) * 10 <= a.amount
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, transaction_type, a.day, a.amount
    ORDER BY b.day, abs(b.amount - a.amount), b.amount
  ) = 1
), series AS (
  SELECT customer_id, transaction_type, day AS first_date, amount AS first_amount, cadence,
         day, amount, hit
  FROM steps ANTI JOIN (
    SELECT customer_id, transaction_type, cadence, next_day AS day, next_amount AS amount FROM steps
  ) USING (customer_id, transaction_type, cadence, day, amount)
  UNION ALL
  SELECT customer_id, transaction_type, first_date, first_amount, cadence,
         next_day, next_amount, next_hit
  FROM series JOIN steps USING (customer_id, transaction_type, cadence, day, amount)
)
SELECT customer_id, transaction_type, first_date, first_amount, cadence, max(day) AS last_date,
       count(*) AS payments, sum(amount) AS total_amount,
       sum(hit)::BIGINT AS near_threshold_payments
FROM series
GROUP BY ALL
HAVING count(*) >= 3
