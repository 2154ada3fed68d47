SELECT customer_id, date_trunc('month', alert_date)::DATE AS month, risk_rating, is_pep,
       count(*) AS alert_count, sum(amount_cad) AS total_amount,
       list_sort(list(DISTINCT transaction_id)) AS transaction_ids,
       coalesce(list_sort(list(DISTINCT flag_reason) FILTER (flag_reason <> '')), []) AS reasons
FROM aml_alerts JOIN bank_customers USING (customer_id)
WHERE status = 'Escalated to FINTRAC' AND alert_date IS NOT NULL
GROUP BY ALL
