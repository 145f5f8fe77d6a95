SELECT transaction_id, t.household_id, transaction_date, amount, description, merchant, transaction_type,
       c.category_name, c.category_type, c.is_essential,
       (SELECT p.category_name FROM categories p WHERE p.category_id = c.parent_category_id)
           AS parent_category,
       account_name, account_type,
       year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       dayofweek(transaction_date)::INTEGER AS day_of_week,
       rpad(dayname(transaction_date), 9, ' ') AS day_name,
       rpad(monthname(transaction_date), 9, ' ') AS month_name,
       strftime(transaction_date, '%Y-%m') AS year_month,
       year || 'Q' || quarter(transaction_date) AS quarter, week(transaction_date)::INTEGER AS week
FROM ledger_transactions t JOIN categories c USING (category_id) JOIN accounts USING (account_id)
