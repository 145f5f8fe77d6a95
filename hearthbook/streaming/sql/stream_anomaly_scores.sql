WITH history AS (
    SELECT category_id, avg(amount) AS category_avg, nullif(stddev_samp(amount), 0) AS deviation
    FROM ledger_transactions WHERE transaction_type = 'debit' GROUP BY ALL
)
SELECT DISTINCT change_id, transaction_id, household_id, category_id, amount, category_avg,
       (amount - category_avg) / deviation AS z_score
FROM transaction_changes JOIN history USING (category_id)
WHERE change_type = 'insert' AND transaction_type = 'debit' AND round(abs(z_score), 11) > 2
