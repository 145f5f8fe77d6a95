WITH spent AS (
    SELECT category_id, date_diff('month', DATE '2025-10-01', transaction_date) AS x, sum(amount) AS y
    FROM ledger_transactions
    WHERE transaction_type = 'debit' AND transaction_date < DATE '2025-10-01' GROUP BY ALL
),
calendar AS (SELECT category_id, unnest(range(min(x), 0)) AS x FROM spent GROUP BY category_id),
lines AS (
    SELECT category_id, count(*)::INTEGER AS months_used, regr_slope(coalesce(y, 0), x) AS slope,
           regr_intercept(coalesce(y, 0), x) AS intercept, unnest([0, 1, 2]) AS ahead
    FROM calendar LEFT JOIN spent USING (category_id, x)
    GROUP BY category_id HAVING count(*) >= 2
)
SELECT category_id, household_id, category_name,
       (DATE '2025-10-01' + to_months(ahead))::DATE AS forecast_month,
       months_used, slope, intercept + slope * ahead AS forecast
FROM lines JOIN categories USING (category_id)
