WITH cells AS (
    SELECT unnest(['statement_date', 'transaction_date']) AS column_name,
           nullif(trim(unnest([statement_date, transaction_date]), ' '), '') AS text
    FROM transaction_imports
    UNION ALL VALUES ('statement_date', NULL), ('transaction_date', NULL)
),
parsed AS (
    SELECT *, if(text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001', try_cast(text AS DATE), NULL) AS day
    FROM cells
)
SELECT column_name, count(text) AS value_count, count(text) - count(day) AS failed_count,
       failed_count = 0 AS converted,
       if(converted, min(day), NULL) AS min_date, if(converted, max(day), NULL) AS max_date
FROM parsed
GROUP BY column_name
