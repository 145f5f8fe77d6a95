WITH named AS (
    SELECT category_id, category_name,
           (SELECT p.category_name FROM categories p WHERE p.category_id = c.parent_category_id)
               AS parent_category
    FROM categories c WHERE parent_category_id IS NOT NULL
)
SELECT household_id, date_trunc('month', transaction_date)::DATE AS month, category_name, parent_category,
       sum(amount) AS total_spend, count(*) AS transaction_count, avg(amount) AS avg_transaction
FROM ledger_transactions JOIN named USING (category_id)
WHERE transaction_type = 'debit'
GROUP BY ALL
