WITH merged AS (
    SELECT * FROM ledger_transactions ANTI JOIN transaction_changes USING (transaction_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at) FROM transaction_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
),
october AS (
    SELECT category_id, sum(amount) AS actual_spend FROM merged
    WHERE transaction_type = 'debit' AND strftime(transaction_date, '%Y-%m') = '2025-10' GROUP BY ALL
)
SELECT budget_id, b.household_id, actual_spend,
       round((100 * actual_spend / nullif(budget_amount, 0))::DECIMAL(30, 9), 1) AS pct_used,
       if(pct_used > 100, 'budget_exceeded', 'budget_warning') AS alert_type,
       if(pct_used > 100, 'high', 'medium') AS severity
FROM budgets b JOIN categories USING (category_id) JOIN october USING (category_id)
WHERE is_active AND parent_category_id IS NOT NULL AND budget_amount > 0 AND pct_used >= 90
