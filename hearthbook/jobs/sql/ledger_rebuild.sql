WITH RECURSIVE rooted AS (
    SELECT category_id FROM categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.category_id
    FROM rooted JOIN categories child ON child.parent_category_id = rooted.category_id
),
figures (object_name, row_count, total, first_date, last_date) AS (
    SELECT 'ledger_transactions', count(*), sum(amount), min(transaction_date), max(transaction_date)
    FROM ledger_transactions
    UNION ALL SELECT 'categories', count(*), 0, NULL, NULL FROM categories
    UNION ALL SELECT 'accounts', count(*), sum(current_balance), NULL, NULL FROM accounts
    UNION ALL SELECT 'budgets', count(*), sum(budget_amount), NULL, NULL FROM budgets
    UNION ALL SELECT 'financial_goals', count(*), sum(target_amount), NULL, NULL FROM financial_goals
    UNION ALL SELECT 'debts', count(*), sum(current_balance), NULL, NULL FROM debts
    UNION ALL SELECT 'recurring_transactions', count(*), sum(amount), NULL, NULL FROM recurring_transactions
    UNION ALL SELECT 'category_hierarchy', count(*), 0, NULL, NULL FROM rooted
    UNION ALL
    SELECT 'account_balances', count(DISTINCT account_id),
           sum(if(transaction_type = 'credit', amount, -amount)), NULL, NULL
    FROM accounts LEFT JOIN ledger_transactions USING (account_id)
)
SELECT * REPLACE (coalesce(total, 0) AS total) FROM figures
