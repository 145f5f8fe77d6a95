WITH steps AS (
    SELECT *, least(end_date, DATE '2026-10-31') AS last_day,
           CASE frequency WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY
                WHEN 'biweekly' THEN INTERVAL 14 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH
                WHEN 'quarterly' THEN INTERVAL 3 MONTH WHEN 'yearly' THEN INTERVAL 12 MONTH END AS step,
           unnest(generate_series(0, last_day - next_occurrence)) AS k
    FROM recurring_transactions WHERE is_active
),
due AS (
    SELECT s.household_id, date_trunc('month', next_occurrence + step * k)::DATE AS month,
           category_type, amount
    FROM steps s JOIN categories USING (category_id) WHERE next_occurrence + step * k <= last_day
),
calendar AS (
    SELECT household_id,
           coalesce(sum(current_balance) FILTER (is_active AND account_type IN ('checking', 'savings')), 0)
               AS cash,
           unnest(generate_series(DATE '2025-11-01', DATE '2026-10-01', INTERVAL 1 MONTH))::DATE AS month
    FROM accounts GROUP BY household_id
),
flows AS (
    SELECT household_id, month, cash, sum(if(category_type = 'income', amount, 0)) AS inflow,
           sum(if(category_type = 'expense', amount, 0)) AS outflow
    FROM calendar LEFT JOIN due USING (household_id, month) GROUP BY ALL
)
SELECT household_id, month, inflow, outflow,
       cash + sum(inflow - outflow) OVER (PARTITION BY household_id ORDER BY month) AS projected_cash
FROM flows
