WITH charges AS (
    SELECT *, transaction_date - lag(transaction_date)
                  OVER (PARTITION BY household_id, account_id, merchant ORDER BY transaction_date) AS gap
    FROM ledger_transactions
    WHERE transaction_type = 'debit' AND account_id IS NOT NULL AND merchant IS NOT NULL
)
SELECT household_id, account_id, merchant, count(*) AS charge_count,
       min(transaction_date) AS first_charge, max(transaction_date) AS last_charge,
       round(avg(amount)::DECIMAL(30, 9), 2) AS monthly_cost
FROM charges
GROUP BY ALL
HAVING count(*) >= 3 AND min(gap) >= 27 AND max(gap) <= 33
   AND avg(amount) > 0 AND stddev_samp(amount) <= avg(amount) / 20
