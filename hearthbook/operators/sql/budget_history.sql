WITH days AS (
    SELECT *, unnest(generate_series(start_date, least(end_date, DATE '2025-10-24'), INTERVAL 1 DAY))::DATE
                  AS transaction_date
    FROM budgets
    WHERE is_active AND category_id IS NOT NULL AND budget_period IN ('monthly', 'quarterly', 'yearly')
),
debits AS (
    SELECT category_id, transaction_date, amount FROM ledger_transactions WHERE transaction_type = 'debit'
),
periods AS (
    SELECT budget_id, household_id,
           date_trunc(replace(budget_period, 'ly', ''), transaction_date)::DATE AS period_start,
           budget_amount, coalesce(sum(amount), 0) AS actual_spend
    FROM days LEFT JOIN debits USING (category_id, transaction_date) GROUP BY ALL
)
SELECT *, budget_amount - actual_spend AS variance,
       sum(budget_amount - actual_spend) OVER (PARTITION BY budget_id ORDER BY period_start)
           AS cumulative_variance
FROM periods
