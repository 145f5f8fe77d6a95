WITH RECURSIVE placed (category_id, lineage) AS (
    SELECT category_id, [category_id] FROM categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.category_id, list_append(placed.lineage, child.category_id)
    FROM placed JOIN categories child ON child.parent_category_id = placed.category_id
),
credited AS (
    SELECT unnest(lineage) AS category_id, placed.category_id AS booked_on, transaction_date, amount
    FROM ledger_transactions JOIN placed USING (category_id)
    WHERE transaction_type = 'debit'
)
SELECT category_id, household_id, category_name, (len(lineage) - 1)::INTEGER AS level,
       date_trunc('month', transaction_date)::DATE AS month,
       sum(if(booked_on = category_id, amount, 0)) AS own_spend,
       sum(amount) AS total_spend, count(*) AS total_count
FROM credited JOIN categories USING (category_id) JOIN placed USING (category_id)
GROUP BY ALL
