WITH results(query_name, key_1, key_2, row_count, amount) AS (
  SELECT 'structuring_suspects', customer_id, NULL::TEXT, near_threshold_txns, total_amount
  FROM ${structuring_suspects}
  UNION ALL
  SELECT 'high_risk_jurisdiction', customer_id, counterparty_country, txn_count, total_exposure_cad
  FROM ${high_risk_jurisdiction}
  UNION ALL
  SELECT 'alert_aging', assigned_to, status, alert_count, total_amount FROM ${alert_aging}
  UNION ALL
  SELECT 'pep_exposure', customer_id, NULL, total_transactions, total_volume_cad FROM ${pep_exposure}
  UNION ALL
  SELECT 'monthly_trend', month, transaction_type, txn_count, total_amount FROM ${monthly_trend}
)
SELECT query_name,
       row_number() OVER (
         PARTITION BY query_name
         ORDER BY if(query_name IN ('alert_aging', 'monthly_trend'), key_1, '') NULLS FIRST,
                  if(query_name IN ('alert_aging', 'structuring_suspects'), row_count, 0) DESC,
                  if(query_name = 'alert_aging', 0, amount) DESC NULLS LAST,
                  key_1 NULLS FIRST, key_2 NULLS FIRST
       ) AS row_no,
       key_1, key_2, row_count, amount
FROM results
QUALIFY row_no <= 8
