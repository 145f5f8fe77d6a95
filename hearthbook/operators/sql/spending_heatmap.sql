SELECT household_id, date_trunc('month', transaction_date)::DATE AS month,
       dayofweek(transaction_date)::INTEGER AS day_of_week,
       sum(amount) AS total_spent, count(*) AS transaction_count
FROM ledger_transactions WHERE transaction_type = 'debit'
GROUP BY ALL
