WITH readable AS MATERIALIZED (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS fields
    FROM load_records WHERE json_type(fields) = 'OBJECT'
),
ranges (table_name, column_name, highest) AS (
    VALUES ('financial_goals', 'priority', 5), ('debts', 'payment_due_day', 31)
),
given AS (SELECT *, fields ->> column_name AS value FROM readable JOIN ranges USING (table_name))
SELECT record_id, household_id, table_name, column_name,
       CASE WHEN NOT regexp_full_match(value, ' *-?[0-9]{1,18} *') THEN 'not_integer'
            WHEN try_cast(value AS BIGINT) NOT BETWEEN 1 AND highest THEN 'out_of_range' END AS rule,
       value
FROM given WHERE rule IS NOT NULL
