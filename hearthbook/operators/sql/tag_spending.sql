WITH tagged AS (
    SELECT DISTINCT transaction_id, household_id, amount, lower(trim(unnest(tags), ' ')) AS tag
    FROM ledger_transactions WHERE transaction_type = 'debit'
)
SELECT household_id, tag, count(*) AS transaction_count, sum(amount) AS total_spent
FROM tagged WHERE tag <> ''
GROUP BY ALL
