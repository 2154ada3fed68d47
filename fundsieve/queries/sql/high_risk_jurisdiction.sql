SELECT customer_id, risk_rating, is_pep, counterparty_country, count(*) AS txn_count,
       sum(amount_cad) AS total_exposure_cad, max(amount_cad) AS largest_single_txn,
       count(*) FILTER (is_flagged) AS already_flagged,
       count(*) FILTER (NOT is_flagged) AS unflagged_exposure
FROM ${rule_high_risk_country} JOIN bank_customers USING (customer_id)
GROUP BY ALL
