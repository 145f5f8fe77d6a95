SELECT *, (amount - avg(amount) OVER category) / nullif(stddev_samp(amount) OVER category, 0) AS z_score
FROM ledger_transactions WHERE category_id IS NOT NULL
WINDOW category AS (PARTITION BY category_id)
QUALIFY round(abs(z_score), 11) > 2
