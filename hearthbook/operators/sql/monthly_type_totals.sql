SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month, category_type,
       sum(amount) AS total_amount, count(*) AS transaction_count, avg(amount) AS avg_amount
FROM ledger_transactions t JOIN categories USING (category_id)
GROUP BY ALL
