SELECT transaction_id, t.household_id,
       (row_number() OVER (PARTITION BY t.household_id ORDER BY amount DESC, transaction_id))::INTEGER
           AS position,
       transaction_date, merchant, category_name, amount
FROM ledger_transactions t JOIN categories USING (category_id)
WHERE transaction_type = 'debit' AND strftime(transaction_date, '%Y-%m') = '2025-10'
QUALIFY position <= 10
