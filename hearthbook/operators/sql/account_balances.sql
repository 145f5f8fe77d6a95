SELECT account_id, household_id, account_name, account_type, current_balance, activity.*
FROM accounts a, LATERAL (
    SELECT coalesce(sum(if(transaction_type = 'credit', amount, -amount)), 0) AS total_transactions,
           count(*) AS transaction_count, max(transaction_date) AS last_transaction_date
    FROM ledger_transactions t WHERE t.account_id = a.account_id
) activity
