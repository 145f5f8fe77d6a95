SELECT household_id, count(*) AS transaction_count,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM ledger_transactions
GROUP BY ROLLUP (household_id)
