WITH uploads AS (
    SELECT batch_id, household_id, count(*) AS line_count, min(copies) AS times_sent,
           list_sort(list((account_id, category_id, transaction_date, amount, description, merchant,
                           transaction_type, is_recurring))) AS content
    FROM (SELECT *, count(*) AS copies FROM transaction_imports GROUP BY ALL)
    GROUP BY batch_id, household_id
)
SELECT * EXCLUDE (content),
       nullif(min(batch_id) OVER (PARTITION BY household_id, content), batch_id) AS original_batch_id
FROM uploads
QUALIFY times_sent > 1 OR original_batch_id IS NOT NULL
