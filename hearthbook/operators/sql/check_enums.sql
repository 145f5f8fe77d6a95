WITH readable AS MATERIALIZED (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS fields
    FROM load_records WHERE json_type(fields) = 'OBJECT'
),
lists (table_name, column_name, allowed) AS (
    VALUES ('categories', 'category_type', ['income', 'expense', 'transfer']),
           ('accounts', 'account_type', ['checking', 'savings', 'credit_card', 'investment', 'loan']),
           ('ledger_transactions', 'transaction_type', ['debit', 'credit', 'transfer']),
           ('budgets', 'budget_period', ['monthly', 'quarterly', 'yearly']),
           ('financial_goals', 'goal_type',
            ['savings', 'debt_payoff', 'investment', 'emergency_fund', 'other']),
           ('debts', 'debt_type',
            ['credit_card', 'student_loan', 'mortgage', 'personal_loan', 'auto_loan', 'other']),
           ('recurring_transactions', 'frequency',
            ['daily', 'weekly', 'biweekly', 'monthly', 'quarterly', 'yearly'])
)
SELECT record_id, household_id, table_name, column_name, fields ->> column_name AS value
FROM readable JOIN lists USING (table_name)
WHERE NOT list_contains(allowed, value)
