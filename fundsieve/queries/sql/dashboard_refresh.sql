WITH bank_transactions AS (FROM ${read_json_transactions}), bank_customers AS (
  SELECT record ->> 'customer_id' AS customer_id, record ->> 'risk_rating' AS risk_rating,
         try_cast(record -> 'is_pep' AS BOOLEAN) AS is_pep
  FROM ${json_records}
  WHERE dataset = 'customers'
), aml_alerts AS (
  SELECT record ->> 'customer_id' AS customer_id, record ->> 'status' AS status,
         try_cast(record ->> 'alert_date' AS DATE) AS alert_date,
         try_cast(record ->> 'amount_cad' AS DECIMAL(18, 2)) AS amount_cad
  FROM ${json_records}
  WHERE dataset = 'alerts'
), scores AS (FROM ${risk_score_breakdown})
SELECT (SELECT count(*) FROM bank_customers) AS customer_count,
       (SELECT count(*) FROM bank_transactions) AS txn_count,
       total_alerts,
       (SELECT count(*) FROM ${json_arrays} WHERE records IS NULL) AS rejected_assets,
       escalation_rate_pct, avg_alert_amount_cad, high_value_alerts,
       (SELECT count(*) FROM scores WHERE risk_tier = 'Critical') AS critical_customers,
       (SELECT coalesce(sum(composite_risk_score), 0) FROM scores) AS score_sum
FROM ${alert_kpis}
