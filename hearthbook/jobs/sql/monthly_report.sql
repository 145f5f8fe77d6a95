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
),
debits AS (
    SELECT t.*, category_name, category_type
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE transaction_type = 'debit' AND t.household_id IN (SELECT household_id FROM accounts)
),
trend AS (
    SELECT household_id, strftime(transaction_date, '%Y-%m') AS month, sum(amount) AS spent
    FROM debits WHERE category_type = 'expense' AND transaction_date >= DATE '2025-04-01' GROUP BY ALL
),
largest AS (
    SELECT *, coalesce(left(merchant, 25), 'N/A') AS payee,
           row_number() OVER (PARTITION BY household_id ORDER BY amount DESC, transaction_id) AS position
    FROM debits WHERE strftime(transaction_date, '%Y-%m') = '2025-10'
),
lines (household_id, section_no, line_no, label, value, line) AS (
    SELECT household_id, 1, 1, 'October 2025', NULL, 'Monthly financial report: October 2025' FROM kpis
    UNION ALL
    SELECT household_id, 2, unnest([1, 2, 3, 4]),
           unnest(['Total Income', 'Total Expenses', 'Net Savings', 'Savings Rate']),
           unnest([income, expenses, savings, savings_rate]),
           unnest([format('Total Income: ${:,.2f}', income::DOUBLE),
                   format('Total Expenses: ${:,.2f}', expenses::DOUBLE),
                   format('Net Savings: ${:,.2f} ({})', savings::DOUBLE, if(savings > 0, 'ok', 'warning')),
                   format('Savings Rate: {}% ({})', round(savings_rate, 1)::VARCHAR,
                          if(savings_rate >= 20, 'green', if(savings_rate >= 10, 'yellow', 'red')))])
    FROM kpis
    UNION ALL
    SELECT household_id, 3, position, category_name, pct_used,
           category_name || if(pct_used > 100,
                               ' is $' || -variance || ' over, with $' || actual_spend || ' spent',
                               ' has used ' || pct_used || '% of its budget')
    FROM used SEMI JOIN kpis USING (household_id) WHERE pct_used >= 90 AND position <= 5
    UNION ALL
    SELECT household_id, 4, position, category_name, pct_used,
           format('{}: budget ${:,.2f}, spent ${:,.2f}, left ${:,.2f} ({}% used)', category_name,
                  budget::DOUBLE, actual_spend::DOUBLE, variance::DOUBLE, pct_used::VARCHAR)
    FROM used SEMI JOIN kpis USING (household_id) WHERE position <= 10
    UNION ALL
    SELECT household_id, 5, row_number() OVER (PARTITION BY household_id ORDER BY month), month, spent,
           format('{}: ${:,.2f} spent', month, spent::DOUBLE)
    FROM trend
    UNION ALL
    SELECT household_id, 6, position, payee, amount,
           format('{} {} ({}): ${:,.2f}', strftime(transaction_date, '%m/%d'), payee, category_name,
                  amount::DOUBLE)
    FROM largest WHERE position <= 10
    UNION ALL
    SELECT household_id, 7, row_number() OVER (PARTITION BY household_id ORDER BY rule_no), code, NULL,
           ['Aim to save at least 20% of your income',
            'Look over the budgets that are nearly or fully used', 'Cut back on ' || worst || ' first',
            'Your budgets are on track', 'Keep saving at this pace'][rule_no]
    FROM advice WHERE applies
)
SELECT * REPLACE (line_no::INTEGER AS line_no) FROM lines
