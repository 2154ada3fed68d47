WITH escalated AS (
  SELECT alert_id, earlier.customer_id, earlier.amount_cad,
         date_trunc('month', earlier.alert_date)::DATE AS month,
         if(earlier.status = 'Escalated to FINTRAC', 1, 2) AS run_no,
         coalesce(later.status = 'Escalated to FINTRAC', false) AS still_escalated,
         coalesce(earlier.customer_id IN (SELECT customer_id FROM bank_customers), false)
           AND earlier.alert_date IS NOT NULL AS is_filed
  FROM aml_alerts AS earlier JOIN ${merge_alert_updates} AS later USING (alert_id)
  WHERE 'Escalated to FINTRAC' IN (earlier.status, later.status)
)
SELECT alert_id, customer_id, month, run_no,
       CASE WHEN NOT is_filed THEN 'set_aside'
            WHEN run_no > min(run_no) OVER (PARTITION BY customer_id, month) THEN 'amendment'
            ELSE 'original' END AS outcome,
       if(is_filed, count(*) OVER filing, NULL) AS filing_alerts,
       if(is_filed, sum(amount_cad) OVER filing, NULL) AS filing_amount, still_escalated
FROM escalated
WINDOW filing AS (PARTITION BY customer_id, month, run_no)
