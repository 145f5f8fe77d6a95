WITH flows AS (
    SELECT t.household_id, sum(amount) FILTER (category_type = 'income') AS earned,
           sum(amount) FILTER (category_type = 'expense' AND transaction_type = 'debit') AS paid
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE strftime(transaction_date, '%Y-%m') = '2025-10' GROUP BY ALL
),
kpis AS (
    SELECT household_id, coalesce(earned, 0) AS income, coalesce(paid, 0) AS expenses,
           income - expenses AS savings,
           if(income > 0, round((100 * savings / income)::DECIMAL(30, 9), 2), 0) AS savings_rate
    FROM (SELECT DISTINCT household_id FROM accounts) LEFT JOIN flows USING (household_id)
),
october AS (
    SELECT category_id, sum(amount) AS debited FROM ledger_transactions
    WHERE transaction_type = 'debit' AND strftime(transaction_date, '%Y-%m') = '2025-10' GROUP BY ALL
),
spent AS (
    SELECT b.*, category_name, coalesce(debited, 0) AS actual_spend,
           if(budget_amount > 0, round((100 * actual_spend / budget_amount)::DECIMAL(30, 9), 1), 0)
               AS pct_used
    FROM budgets b JOIN categories USING (category_id) LEFT JOIN october USING (category_id)
    WHERE is_active AND parent_category_id IS NOT NULL
),
used AS (
    SELECT budget_id, household_id,
           (row_number() OVER (PARTITION BY household_id ORDER BY pct_used DESC, budget_id))::INTEGER
               AS position,
           category_name, budget_amount AS budget, actual_spend, budget - actual_spend AS variance, pct_used
    FROM spent
),
standing AS (
    SELECT household_id, savings_rate < 20 AS saves_little, coalesce(pct_used, 0) AS top_usage,
           category_name AS worst, NOT saves_little AND top_usage < 90 AS all_is_well
    FROM kpis LEFT JOIN (SELECT * FROM used WHERE position = 1) USING (household_id)
),
advice AS (
    SELECT household_id, worst, unnest([1, 2, 3, 4, 5]) AS rule_no,
           unnest(['save_more', 'review_budgets', 'reduce_category', 'on_track', 'keep_saving']) AS code,
           unnest([saves_little, top_usage >= 90, top_usage > 100, all_is_well, all_is_well]) AS applies
    FROM standing
)
SELECT household_id, rule_no, code, if(rule_no = 3, worst, NULL) AS category_name,
       ['Aim to save at least 20% of your income',
        'Look over the budgets that are nearly or fully used', 'Cut back on ' || worst || ' first',
        'Your budgets are on track', 'Keep saving at this pace'][rule_no] AS message
FROM advice WHERE applies
