WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY merchant) AS uses,
           regexp_replace(trim(regexp_replace(lower(merchant), '[[:space:]]+', ' ', 'g'), ' '),
                          ' #[0-9]+$', '') AS merchant_key
    FROM ledger_transactions WHERE transaction_type = 'debit'
)
SELECT merchant_key, first(merchant ORDER BY uses DESC, merchant) AS display_name,
       count(DISTINCT merchant) AS spelling_count, count(DISTINCT household_id) AS household_count,
       count(*) AS transaction_count, sum(amount) AS total_spent
FROM keyed WHERE merchant_key <> ''
GROUP BY ALL
