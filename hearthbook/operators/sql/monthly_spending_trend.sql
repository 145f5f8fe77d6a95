WITH spend AS (
    SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month, category_name,
           sum(amount) AS monthly_spend, count(*) AS transaction_count
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE transaction_type = 'debit' GROUP BY ALL
)
SELECT *, avg(monthly_spend) OVER (series ROWS 2 PRECEDING) AS three_month_avg,
       monthly_spend - lag(monthly_spend) OVER series AS mom_change
FROM spend
WINDOW series AS (PARTITION BY household_id, category_name ORDER BY month)
