SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month, category_name,
       sum(amount) AS monthly_spend, count(*) AS transaction_count
FROM ledger_transactions t JOIN categories USING (category_id)
WHERE transaction_type = 'debit'
GROUP BY ALL
