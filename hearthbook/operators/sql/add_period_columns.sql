SELECT *, strftime(transaction_date, '%Y-%m') AS year_month,
       year(transaction_date) || 'Q' || quarter(transaction_date) AS quarter,
       week(transaction_date)::INTEGER AS week
FROM ledger_transactions
