SELECT dataset, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS check_sum
FROM (
  SELECT 'customers' AS dataset, count(*) AS row_count,
         sum(monthly_income_est)::DECIMAL(38, 2) AS total
  FROM bank_customers
  UNION ALL SELECT 'transactions', count(*), sum(amount_cad) FROM bank_transactions
  UNION ALL SELECT 'alerts', count(*), sum(amount_cad) FROM aml_alerts
  UNION ALL SELECT 'structuring_suspects', count(*), sum(total_amount) FROM ${detect_structuring}
  UNION ALL SELECT 'customer_risk_scores', count(*), sum(composite_risk_score)::DECIMAL(38, 2)
            FROM ${customer_risk_scores}
  UNION ALL SELECT 'jurisdiction_exposure', count(*), sum(total_cad) FROM ${jurisdiction_exposure}
)
