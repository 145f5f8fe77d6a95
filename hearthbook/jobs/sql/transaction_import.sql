WITH parsed AS (
    SELECT DISTINCT *,
           if(transaction_date SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND trim(transaction_date) >= '0001',
              try_cast(transaction_date AS DATE), NULL) AS day,
           if(amount SIMILAR TO ' *-?\d+(\.\d+)? *', try_cast(amount AS DECIMAL(12, 2)), NULL) AS money
    FROM transaction_imports
),
checked AS (
    SELECT line_id, l.household_id, day, money,
           CASE WHEN day IS NULL THEN 'date'
                WHEN money IS NULL THEN 'amount'
                WHEN transaction_type NOT IN ('debit', 'credit', 'transfer') THEN 'type'
                WHEN length(merchant) > 200 THEN 'merchant'
                WHEN lower(trim(is_recurring, ' ')) NOT IN ('t', 'f', 'true', 'false') THEN 'flag'
                WHEN l.account_id IS DISTINCT FROM a.account_id THEN 'account'
                WHEN l.category_id IS DISTINCT FROM c.category_id THEN 'category' END AS reason
    FROM parsed l
    LEFT JOIN accounts a ON a.account_id = l.account_id AND a.household_id = l.household_id
    LEFT JOIN categories c ON c.category_id = l.category_id AND c.household_id = l.household_id
)
SELECT line_id, household_id, reason,
       (SELECT coalesce(max(transaction_id), 0) FROM ledger_transactions)
           + row_number() OVER (ORDER BY line_id) AS transaction_id,
       day AS transaction_date, money AS amount
FROM checked WHERE reason IS NULL
UNION ALL
SELECT line_id, household_id, reason, NULL, NULL, NULL FROM checked WHERE reason IS NOT NULL
