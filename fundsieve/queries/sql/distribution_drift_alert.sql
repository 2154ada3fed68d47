SELECT batch_id, 'transaction_amount_distribution' AS metric, severity,
       0::DECIMAL(20, 4) AS baseline_value, psi::DECIMAL(20, 4) AS current_value,
       0::DECIMAL(28, 1) AS pct_change,
       concat('Amounts no longer follow the baseline: PSI is ', current_value, ' (threshold: 0.2).')
         AS message
FROM ${amount_psi}
WHERE severity IS NOT NULL
