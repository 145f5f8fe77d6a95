WITH readable AS MATERIALIZED (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS fields
    FROM load_records WHERE json_type(fields) = 'OBJECT'
),
defaults (table_name, column_name, fallback) AS (
    VALUES ('categories', 'is_essential', 'false'), ('ledger_transactions', 'is_recurring', 'false'),
           ('accounts', 'current_balance', '0.00'), ('financial_goals', 'current_amount', '0.00'),
           ('accounts', 'currency', 'USD'), ('accounts', 'is_active', 'true'),
           ('budgets', 'is_active', 'true'), ('financial_goals', 'is_active', 'true'),
           ('debts', 'is_active', 'true'), ('recurring_transactions', 'is_active', 'true')
)
SELECT record_id, household_id, table_name, column_name,
       if(json_exists(fields, column_name), fields ->> column_name, fallback) AS value,
       NOT json_exists(fields, column_name) AS defaulted, received_at AS created_at
FROM readable JOIN defaults USING (table_name)
