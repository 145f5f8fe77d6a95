WITH held AS (
    SELECT household_id, coalesce(sum(current_balance) FILTER (is_active), 0) AS account_total
    FROM accounts GROUP BY ALL
),
owed AS (SELECT household_id, sum(current_balance) AS debt FROM debts WHERE is_active GROUP BY ALL),
flows AS (
    SELECT t.household_id, sum(if(category_type = 'income', amount, 0)) AS earned,
           sum(if(category_type = 'expense' AND transaction_type = 'debit', amount, 0)) AS spent
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE transaction_date BETWEEN DATE '2024-10-01' AND DATE '2025-09-30' GROUP BY ALL
),
october AS (
    SELECT category_id, sum(amount) AS debited FROM ledger_transactions
    WHERE transaction_type = 'debit' AND strftime(transaction_date, '%Y-%m') = '2025-10' GROUP BY ALL
),
health AS (
    SELECT b.household_id, count(*) AS tracked,
           count(*) FILTER (coalesce(debited, 0) <= budget_amount) AS kept
    FROM budgets b JOIN categories USING (category_id) LEFT JOIN october USING (category_id)
    WHERE is_active AND parent_category_id IS NOT NULL GROUP BY ALL
),
goals AS (
    SELECT household_id, coalesce(sum(current_amount), 0) / nullif(sum(target_amount), 0) AS reached
    FROM financial_goals WHERE is_active GROUP BY ALL
)
SELECT household_id, account_total, coalesce(debt, 0) AS debt_total,
       coalesce(earned, 0) AS income, coalesce(spent, 0) AS expenses,
       round((100 * (earned - spent) / nullif(earned, 0))::DECIMAL(30, 9), 2) AS savings_rate_pct,
       coalesce(tracked, 0) AS budget_count, coalesce(kept, 0) AS budgets_within,
       round((100 * reached)::DECIMAL(30, 9), 2) AS goal_pct
FROM held LEFT JOIN owed USING (household_id) LEFT JOIN flows USING (household_id)
LEFT JOIN health USING (household_id) LEFT JOIN goals USING (household_id)
