WITH spend AS (
    SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month, category_name,
           sum(amount) AS monthly_spend, count(*) AS transaction_count
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE transaction_type = 'debit' GROUP BY ALL
)
SELECT * EXCLUDE (transaction_count),
       (rank() OVER (whole_month ORDER BY monthly_spend DESC))::INTEGER AS spend_rank,
       round((100 * monthly_spend / nullif(sum(monthly_spend) OVER whole_month, 0))::DECIMAL(30, 9), 2)
           AS share_pct
FROM spend
WINDOW whole_month AS (PARTITION BY household_id, month)
