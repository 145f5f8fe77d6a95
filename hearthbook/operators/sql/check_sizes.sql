WITH readable AS MATERIALIZED (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS fields
    FROM load_records WHERE json_type(fields) = 'OBJECT'
),
limits (table_name, column_name, max_length) AS (
    VALUES ('categories', 'category_name', 100), ('accounts', 'account_name', 100),
           ('accounts', 'currency', 3), ('ledger_transactions', 'merchant', 200),
           ('financial_goals', 'goal_name', 200), ('debts', 'debt_name', 200),
           ('recurring_transactions', 'description', 200),
           ('ledger_transactions', 'amount', NULL), ('recurring_transactions', 'amount', NULL),
           ('accounts', 'current_balance', NULL), ('budgets', 'budget_amount', NULL),
           ('financial_goals', 'target_amount', NULL), ('financial_goals', 'current_amount', NULL),
           ('debts', 'principal_amount', NULL), ('debts', 'current_balance', NULL),
           ('debts', 'interest_rate', NULL), ('debts', 'minimum_payment', NULL)
),
given AS (SELECT *, fields ->> column_name AS value FROM readable JOIN limits USING (table_name))
SELECT record_id, household_id, table_name, column_name,
       CASE WHEN max_length IS NOT NULL THEN if(length(value) > max_length, 'too_long', NULL)
            WHEN NOT regexp_full_match(value, ' *-?[0-9]+(\.[0-9]+)? *') THEN 'not_decimal'
            WHEN column_name = 'interest_rate' AND try_cast(value AS DECIMAL(5, 4)) IS NULL THEN 'overflow'
            WHEN try_cast(value AS DECIMAL(12, 2)) IS NULL THEN 'overflow' END AS rule
FROM given WHERE value IS NOT NULL AND rule IS NOT NULL
