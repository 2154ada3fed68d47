-- Each customer's large dealings with each high-risk country, and how many went unflagged.
WITH dealings AS (
  SELECT customer_id, counterparty_country,
         count(*) AS txn_count,
         sum(amount_cad) AS total_exposure_cad,
         max(amount_cad) AS largest_single_txn,
         count_if(is_flagged) AS already_flagged,
         count_if(NOT is_flagged) AS unflagged_exposure
  FROM transactions
  WHERE amount_cad > :large_amount AND counterparty_country IN (:high_risk_countries)
  GROUP BY ALL
)
SELECT customer_id, risk_rating, is_pep, dealings.* EXCEPT (customer_id)
FROM dealings JOIN customers USING (customer_id)
