WITH spent AS (
    SELECT category_id, date_diff('month', transaction_date, DATE '2025-10-01') AS age,
           sum(amount) AS amount
    FROM ledger_transactions WHERE transaction_type = 'debit' GROUP BY ALL
),
calendar AS (
    SELECT *, unnest(generate_series(1, 12)) AS age
    FROM categories WHERE parent_category_id IS NOT NULL AND category_type = 'expense'
)
SELECT category_id, household_id, category_name, count(*) FILTER (amount > 0) AS months_with_spend,
       ceil(quantile_disc(coalesce(amount, 0), 0.75))::DECIMAL(22, 2) AS suggested_budget,
       (SELECT max(budget_amount) FROM budgets b
        WHERE b.category_id = c.category_id AND is_active AND budget_period = 'monthly')
           AS current_budget
FROM calendar c LEFT JOIN spent USING (category_id, age)
GROUP BY category_id, household_id, category_name HAVING months_with_spend >= 6
