WITH readable AS MATERIALIZED (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS fields
    FROM load_records WHERE json_type(fields) = 'OBJECT'
),
id_columns (table_name, column_name, refers_to) AS (
    VALUES ('categories', 'category_id', NULL), ('accounts', 'account_id', NULL),
           ('ledger_transactions', 'transaction_id', NULL), ('budgets', 'budget_id', NULL),
           ('financial_goals', 'goal_id', NULL), ('debts', 'debt_id', NULL),
           ('recurring_transactions', 'recurring_id', NULL),
           ('categories', 'parent_category_id', 'categories'),
           ('ledger_transactions', 'category_id', 'categories'),
           ('ledger_transactions', 'account_id', 'accounts'), ('budgets', 'category_id', 'categories'),
           ('recurring_transactions', 'category_id', 'categories')
),
ids AS (
    SELECT *, fields ->> column_name AS value,
           if(regexp_full_match(value, ' *-?[0-9]{1,18} *'), try_cast(value AS BIGINT), NULL) AS id
    FROM readable JOIN id_columns USING (table_name)
),
owned AS (
    SELECT *, min(if(refers_to IS NULL AND id IS NOT NULL, record_id, NULL))
                  OVER (PARTITION BY household_id, coalesce(refers_to, table_name), id) AS first_owner
    FROM ids
)
SELECT record_id, household_id, table_name, column_name,
       CASE WHEN refers_to IS NOT NULL THEN if(value IS NOT NULL AND first_owner IS NULL, 'dangling', NULL)
            WHEN id IS NULL THEN 'missing_key'
            WHEN first_owner < record_id THEN 'duplicate_key' END AS rule
FROM owned WHERE rule IS NOT NULL
