SELECT *, 'kept' AS origin FROM bank_transactions ANTI JOIN txn_feed USING (transaction_id)
UNION ALL
SELECT DISTINCT *,
       if(transaction_id IN (SELECT transaction_id FROM bank_transactions), 'updated', 'inserted')
FROM ${flag_transactions}
