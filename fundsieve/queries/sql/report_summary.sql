SELECT metric, section_label, value::DECIMAL(28, 2) AS value
FROM (
  SELECT 'customers' AS metric, 'Scope' AS section_label, count(*) AS value FROM bank_customers
  UNION ALL SELECT 'transactions', 'Scope', count(*) FROM bank_transactions
  UNION ALL SELECT 'structuring_customers', 'Structuring', count(*) FROM ${detect_structuring}
  UNION ALL SELECT 'velocity_customers', 'Transaction bursts', count(*) FROM ${velocity_analysis}
  UNION ALL SELECT 'critical_customers', 'Customer risk', count(*) FILTER (risk_tier = 'Critical')
            FROM ${customer_risk_scores}
  UNION ALL SELECT 'countries', 'Counterparty countries', count(DISTINCT counterparty_country)
            FROM bank_transactions
  UNION ALL SELECT name, 'Alert queue', value
            FROM ${alert_kpis} UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL SELECT name, 'Data quality', value FROM (UNPIVOT ${quality_summary} ON COLUMNS(*))
)
