WITH counted AS (
    SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month,
           if(category_type = 'income', amount, -amount) AS saved,
           coalesce(t.created_at::DATE > last_day(transaction_date), false) AS late,
           t.created_at::DATE - transaction_date AS days_late
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE category_type = 'income' OR (category_type = 'expense' AND transaction_type = 'debit')
)
SELECT household_id, month, count(*) FILTER (late) AS late_count,
       (max(days_late) FILTER (late))::INTEGER AS max_days_late,
       sum(if(late, 0, saved)) AS savings_at_close, sum(saved) AS savings_now
FROM counted
GROUP BY ALL HAVING bool_or(late)
