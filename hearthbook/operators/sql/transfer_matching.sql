WITH transfers AS (
    SELECT * FROM ledger_transactions WHERE transaction_type = 'transfer' AND account_id IS NOT NULL
),
credits AS (SELECT * FROM ledger_transactions WHERE transaction_type = 'credit')
SELECT t.transaction_id, t.household_id, t.account_id, t.transaction_date, t.amount,
       c.transaction_id AS credit_id, c.account_id AS to_account_id,
       (c.transaction_date - t.transaction_date)::INTEGER AS days_in_transit
FROM transfers t
LEFT JOIN credits c
       ON c.household_id = t.household_id AND c.amount = t.amount AND c.account_id <> t.account_id
      AND c.transaction_date BETWEEN t.transaction_date AND t.transaction_date + 3
QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY days_in_transit, credit_id) = 1
