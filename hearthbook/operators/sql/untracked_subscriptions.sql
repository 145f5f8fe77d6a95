WITH charges AS (
    SELECT *, transaction_date - lag(transaction_date)
                  OVER (PARTITION BY household_id, account_id, merchant ORDER BY transaction_date) AS gap
    FROM ledger_transactions
    WHERE transaction_type = 'debit' AND account_id IS NOT NULL AND merchant IS NOT NULL
),
running AS (
    SELECT household_id, account_id, merchant, count(*) AS charge_count,
           min(transaction_date) AS first_charge, max(transaction_date) AS last_charge,
           round(avg(amount)::DECIMAL(30, 9), 2) AS monthly_cost,
           arg_max(category_id, transaction_date) AS category_id
    FROM charges
    GROUP BY household_id, account_id, merchant
    HAVING count(*) >= 3 AND min(gap) >= 27 AND max(gap) <= 33 AND last_charge >= DATE '2025-10-24' - 33
       AND avg(amount) > 0 AND stddev_samp(amount) <= avg(amount) / 20
)
SELECT * FROM running s
WHERE NOT EXISTS (
    SELECT 1 FROM recurring_transactions r
    WHERE r.category_id = s.category_id AND is_active AND frequency = 'monthly'
      AND abs(amount - monthly_cost) <= 0.15 * monthly_cost
)
