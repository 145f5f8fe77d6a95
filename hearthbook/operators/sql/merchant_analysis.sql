SELECT household_id, merchant, count(*) AS transaction_count, sum(amount) AS total_spent,
       total_spent / transaction_count AS avg_transaction,
       min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
       stddev_samp(amount) AS amount_stddev,
       (last_transaction - first_transaction)::INTEGER AS days_active,
       days_active / (transaction_count - 1) AS avg_days_between
FROM ledger_transactions WHERE transaction_type = 'debit' AND merchant IS NOT NULL
GROUP BY household_id, merchant HAVING transaction_count >= 2
