SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month,
       sum(if(is_essential, amount, 0)) AS essential_spend,
       sum(if(is_essential, 0, amount)) AS discretionary_spend,
       round((100 * essential_spend / nullif(sum(amount), 0))::DECIMAL(30, 9), 2) AS essential_pct
FROM ledger_transactions t JOIN categories USING (category_id)
WHERE transaction_type = 'debit' AND category_type = 'expense'
GROUP BY t.household_id, month
