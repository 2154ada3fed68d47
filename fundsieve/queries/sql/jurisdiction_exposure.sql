SELECT counterparty_country, count(*) AS txn_count, coalesce(sum(amount_cad), 0) AS total_cad,
       ${mean_amount} AS avg_amount, count(*) FILTER (is_flagged) AS flagged,
       ${in_high_risk_country} AS is_high_risk,
       (round(1000 * flagged / txn_count) / 10)::DECIMAL(4, 1) AS flag_rate_pct
FROM bank_transactions
WHERE counterparty_country IS NOT NULL
GROUP BY counterparty_country
