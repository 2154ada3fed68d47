WITH deposits AS (
  SELECT customer_id, transaction_date AS deposit_date, sum(amount_cad) AS deposit_total
  FROM bank_transactions
  WHERE transaction_type IN ('Cash Deposit', 'Cheque Deposit') AND amount_cad > 0
  GROUP BY ALL
)
SELECT transaction_id, t.customer_id, transaction_date, amount_cad, deposit_date, deposit_total,
       transaction_date - deposit_date AS days_held
FROM bank_transactions t
ASOF JOIN deposits d ON t.customer_id = d.customer_id AND transaction_date >= deposit_date
WHERE transaction_type IN ('Wire Transfer', 'Cash Withdrawal') AND amount_cad > 5000
  AND days_held <= 6 AND amount_cad BETWEEN deposit_total * 0.9 AND deposit_total
