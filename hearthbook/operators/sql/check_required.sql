WITH readable AS MATERIALIZED (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS fields
    FROM load_records WHERE json_type(fields) = 'OBJECT'
),
required (table_name, names) AS (
    VALUES ('categories', ['category_name']), ('accounts', ['account_name']),
           ('ledger_transactions', ['transaction_date', 'amount']),
           ('budgets', ['budget_amount', 'start_date']),
           ('financial_goals', ['goal_name', 'target_amount']),
           ('debts', ['debt_name', 'principal_amount', 'current_balance', 'interest_rate',
                      'minimum_payment', 'start_date']),
           ('recurring_transactions', ['description', 'amount', 'start_date', 'next_occurrence'])
)
SELECT record_id, household_id, table_name, column_name
FROM readable JOIN (SELECT table_name, unnest(names) AS column_name FROM required) USING (table_name)
WHERE (fields ->> column_name) IS NULL
