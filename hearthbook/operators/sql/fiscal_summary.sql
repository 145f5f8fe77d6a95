SELECT t.household_id,
       (year(transaction_date) + if(month(transaction_date) >= 7, 1, 0))::INTEGER AS fiscal_year,
       ((month(transaction_date) + 5) % 12 // 3 + 1)::INTEGER AS fiscal_quarter,
       sum(if(category_type = 'income', amount, 0)) AS total_income,
       sum(if(category_type = 'expense' AND transaction_type = 'debit', amount, 0)) AS total_expenses,
       total_income - total_expenses AS net_savings,
       round((100 * net_savings / nullif(total_income, 0))::DECIMAL(30, 9), 2) AS savings_rate_pct
FROM ledger_transactions t JOIN categories USING (category_id)
GROUP BY t.household_id, fiscal_year, fiscal_quarter
