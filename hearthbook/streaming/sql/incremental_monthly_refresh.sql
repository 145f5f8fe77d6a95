WITH merged AS (
    SELECT * FROM ledger_transactions ANTI JOIN transaction_changes USING (transaction_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at) FROM transaction_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
)
SELECT household_id, date_trunc('month', transaction_date)::DATE AS month, category_id,
       sum(amount) AS monthly_spend, count(*) AS transaction_count
FROM merged WHERE transaction_type = 'debit'
GROUP BY ALL
