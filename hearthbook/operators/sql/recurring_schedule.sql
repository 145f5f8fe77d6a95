WITH steps AS (
    SELECT *, least(end_date, DATE '2026-10-24') AS last_day,
           CASE frequency WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY
                WHEN 'biweekly' THEN INTERVAL 14 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH
                WHEN 'quarterly' THEN INTERVAL 3 MONTH WHEN 'yearly' THEN INTERVAL 12 MONTH END AS step,
           unnest(generate_series(0, last_day - next_occurrence)) AS k
    FROM recurring_transactions WHERE is_active
)
SELECT recurring_id, household_id, (k + 1)::INTEGER AS occurrence_no,
       (next_occurrence + step * k)::DATE AS due_date, category_id, description, amount
FROM steps WHERE due_date <= last_day
