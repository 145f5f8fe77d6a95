SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month,
       sum(if(category_type = 'expense', amount, 0)) AS expense,
       sum(if(category_type = 'income', amount, 0)) AS income,
       sum(if(category_type = 'transfer', amount, 0)) AS transfer,
       income - expense AS savings,
       round((100 * savings / nullif(income, 0))::DECIMAL(30, 9), 2) AS savings_rate
FROM ledger_transactions t JOIN categories USING (category_id)
WHERE category_type IS NOT NULL
GROUP BY t.household_id, month
