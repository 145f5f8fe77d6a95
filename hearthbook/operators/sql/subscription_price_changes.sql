WITH days AS (
    SELECT household_id, account_id, merchant, transaction_date AS day,
           if(count(*) = 1, max(amount), NULL) AS price
    FROM ledger_transactions
    WHERE transaction_type = 'debit' AND account_id IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, list(day) OVER four AS d, list(price) OVER four AS p FROM days
    WINDOW four AS (
        PARTITION BY household_id, account_id, merchant
        ORDER BY day ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
)
SELECT household_id, account_id, merchant, d[3] AS change_date, p[2] AS old_price, p[3] AS new_price,
       round((100 * (new_price - old_price) / nullif(old_price, 0))::DECIMAL(30, 9), 2) AS change_pct
FROM runs
WHERE p[1] = p[2] AND p[2] <> p[3] AND p[3] = p[4] AND d[2] - d[1] BETWEEN 27 AND 33
  AND d[3] - d[2] BETWEEN 27 AND 33 AND d[4] - d[3] BETWEEN 27 AND 33
