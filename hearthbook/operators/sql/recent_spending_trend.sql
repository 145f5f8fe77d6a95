SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month, sum(amount) AS total_spent
FROM ledger_transactions t JOIN categories USING (category_id)
WHERE transaction_type = 'debit' AND category_type = 'expense' AND transaction_date >= DATE '2025-04-01'
GROUP BY ALL
