WITH october AS (
    SELECT category_id, sum(amount) AS debited, count(*) AS debits FROM ledger_transactions
    WHERE transaction_type = 'debit' AND strftime(transaction_date, '%Y-%m') = '2025-10' GROUP BY ALL
)
SELECT budget_id, b.household_id, category_name, budget_amount,
       coalesce(debited, 0) AS actual_spend, budget_amount - actual_spend AS variance,
       round((100 * actual_spend / nullif(budget_amount, 0))::DECIMAL(30, 9), 1) AS pct_used,
       coalesce(debits, 0) AS num_transactions
FROM budgets b JOIN categories USING (category_id) LEFT JOIN october USING (category_id)
WHERE is_active AND parent_category_id IS NOT NULL AND budget_period = 'monthly'
