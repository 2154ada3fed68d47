WITH faults AS (
  SELECT batch_id,
         count(*) - count(amount_cad) AS no_null_amounts,
         count(*) FILTER (amount_cad <= 0) AS positive_amounts,
         count(*) - count(*) FILTER (
           length(transaction_date) = 10 AND try_cast(transaction_date AS DATE)::TEXT = transaction_date
         ) AS valid_dates,
         count(*) - count(DISTINCT transaction_id) AS no_duplicate_txn_ids,
         count(*) - count(transaction_type) AS valid_transaction_types,
         count(*) > count(amount_cad) AS lacks_amounts
  FROM incoming_batches
  GROUP BY batch_id
)
SELECT batch_id, check_name,
       failed_count = 0 AND NOT (check_name = 'positive_amounts' AND lacks_amounts) AS passed,
       failed_count
FROM faults UNPIVOT (failed_count FOR check_name IN (
  no_null_amounts, positive_amounts, valid_dates, no_duplicate_txn_ids, valid_transaction_types
))
