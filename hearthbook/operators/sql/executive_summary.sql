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
)
SELECT household_id, unnest([1, 2, 3, 4]) AS position,
       unnest(['Total Income', 'Total Expenses', 'Net Savings', 'Savings Rate']) AS metric,
       unnest([income, expenses, savings, savings_rate]) AS amount,
       unnest(['income', 'expense', if(savings > 0, 'ok', 'warning'),
               if(savings_rate >= 20, 'green', if(savings_rate >= 10, 'yellow', 'red'))]) AS status
FROM kpis
