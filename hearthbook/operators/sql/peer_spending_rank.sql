WITH spend AS (
    SELECT t.household_id, date_trunc('month', transaction_date)::DATE AS month, category_name,
           sum(amount) AS monthly_spend
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE transaction_type = 'debit' AND category_type = 'expense' GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count, median(monthly_spend::DOUBLE) OVER peers AS peer_median,
       percent_rank() OVER (peers ORDER BY monthly_spend) AS peer_percentile
FROM spend
WINDOW peers AS (PARTITION BY month, category_name)
