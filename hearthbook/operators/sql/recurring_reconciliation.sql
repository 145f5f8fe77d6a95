WITH steps AS (
    SELECT *, least(end_date, DATE '2025-10-24') AS last_day,
           CASE frequency WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY
                WHEN 'biweekly' THEN INTERVAL 14 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH
                WHEN 'quarterly' THEN INTERVAL 3 MONTH WHEN 'yearly' THEN INTERVAL 12 MONTH END AS step,
           unnest(generate_series(0, last_day - start_date)) AS k
    FROM recurring_transactions WHERE is_active AND category_id IS NOT NULL
),
due AS (SELECT *, (start_date + step * k)::DATE AS due_date FROM steps WHERE due_date <= last_day)
SELECT recurring_id, due.household_id, due_date,
       CASE WHEN t.amount = due.amount THEN 'paid' WHEN t.amount <> due.amount THEN 'changed'
            ELSE 'missed' END AS status,
       transaction_id, t.amount - due.amount AS difference
FROM due
LEFT JOIN ledger_transactions t
       ON t.category_id = due.category_id AND transaction_date BETWEEN due_date - 3 AND due_date + 3
QUALIFY row_number() OVER (
    PARTITION BY recurring_id, due_date
    ORDER BY abs(difference), abs(transaction_date - due_date), transaction_id
) = 1
