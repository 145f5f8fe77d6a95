WITH so_far AS (
    SELECT category_id, sum(amount) AS debited FROM ledger_transactions
    WHERE transaction_type = 'debit' AND transaction_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-24'
    GROUP BY ALL
)
SELECT budget_id, b.household_id, category_name, budget_amount, coalesce(debited, 0) AS spent_to_date,
       round((spent_to_date * 31 / 24)::DECIMAL(30, 6), 2) AS projected_spend,
       budget_amount - projected_spend AS projected_variance, projected_variance < 0 AS will_exceed
FROM budgets b JOIN categories USING (category_id) LEFT JOIN so_far USING (category_id)
WHERE is_active AND parent_category_id IS NOT NULL AND budget_period = 'monthly'
