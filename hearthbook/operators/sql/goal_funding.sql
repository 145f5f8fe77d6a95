WITH saved AS (
    SELECT t.household_id,
           sum(CASE WHEN category_type = 'income' THEN amount
                    WHEN category_type = 'expense' AND transaction_type = 'debit' THEN -amount END) AS net
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE transaction_date BETWEEN DATE '2025-04-01' AND DATE '2025-09-30' GROUP BY ALL
),
needs AS (
    SELECT *, target_amount - coalesce(current_amount, 0) AS missing,
           round((missing * 30 / (target_date - DATE '2025-10-24'))::DECIMAL(30, 7), 2) AS monthly_need,
           greatest(round((net / 6)::DECIMAL(30, 6), 2), 0) AS monthly_surplus
    FROM financial_goals LEFT JOIN saved USING (household_id)
    WHERE is_active AND target_date > DATE '2025-10-24' AND missing > 0
)
SELECT goal_id, household_id, monthly_need, monthly_surplus,
       least(monthly_need, greatest(monthly_surplus + monthly_need - sum(monthly_need) OVER queue, 0))
           AS allocated,
       allocated = monthly_need AS on_track
FROM needs
WINDOW queue AS (PARTITION BY household_id ORDER BY priority NULLS LAST, target_date, goal_id)
