WITH spent AS (
    SELECT category_id, date_diff('month', DATE '2025-07-01', transaction_date) AS x, sum(amount) AS y
    FROM ledger_transactions WHERE transaction_type = 'debit' GROUP BY ALL
),
calendar AS (SELECT category_id, unnest(range(min(x), 0)) AS x FROM spent GROUP BY category_id),
lines AS (
    SELECT category_id, avg(coalesce(y, 0)) AS flat, regr_slope(coalesce(y, 0), x) AS slope,
           regr_intercept(coalesce(y, 0), x) AS intercept
    FROM calendar LEFT JOIN spent USING (category_id, x)
    GROUP BY category_id HAVING count(*) >= 2
)
SELECT household_id, count(*) AS forecast_count, sum(coalesce(y, 0)) AS actual_spend,
       avg(abs(intercept + slope * x - coalesce(y, 0))) AS trend_error,
       avg(abs(flat - coalesce(y, 0))) AS flat_error
FROM (SELECT *, unnest([0, 1, 2]) AS x FROM lines)
JOIN categories USING (category_id) LEFT JOIN spent USING (category_id, x)
GROUP BY ALL
