WITH october AS (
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
)
SELECT budget_id, household_id, category_name,
       if(pct_used > 100, 'budget_exceeded', 'budget_warning') AS alert_type,
       if(pct_used > 100, 'high', 'medium') AS severity,
       actual_spend, pct_used, if(pct_used > 100, -variance, NULL) AS overage,
       category_name || if(pct_used > 100,
                           ' is $' || overage || ' over, with $' || actual_spend || ' spent',
                           ' has used ' || pct_used || '% of its budget') AS message
FROM used WHERE pct_used >= 90
