WITH scored AS (
    SELECT t.*, category_name, avg(amount) OVER category AS category_avg,
           round((amount - category_avg) / nullif(stddev_samp(amount) OVER category, 0), 11) AS z
    FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE transaction_type = 'debit'
    WINDOW category AS (PARTITION BY category_id)
)
SELECT transaction_id, household_id, transaction_date, category_name, amount, merchant,
       category_avg, round(z::DECIMAL(30, 9), 2) AS z_score
FROM scored WHERE abs(z) > 2
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY abs(z) DESC, transaction_id) <= 50
