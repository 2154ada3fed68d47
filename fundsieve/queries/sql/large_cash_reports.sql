SELECT transaction_id, t.customer_id, transaction_date, transaction_type, amount_cad,
       count(*) OVER (PARTITION BY transaction_id) AS source_rows,
       c.customer_id IS NOT NULL AS customer_known, segment, country_of_origin, is_pep
FROM bank_transactions t LEFT JOIN bank_customers c ON t.customer_id = c.customer_id
WHERE ${is_cash} AND amount_cad >= 10000
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY amount_cad DESC, transaction_date NULLS LAST, t.customer_id NULLS LAST, transaction_type
) = 1
