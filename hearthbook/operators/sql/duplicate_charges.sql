SELECT transaction_id, household_id, account_id, transaction_date, merchant, amount,
       min(transaction_id) OVER charge AS original_id, count(*) OVER charge AS group_size
FROM ledger_transactions
WHERE transaction_type = 'debit' AND account_id IS NOT NULL AND merchant IS NOT NULL
WINDOW charge AS (PARTITION BY account_id, transaction_date, merchant, amount)
QUALIFY transaction_id > original_id
