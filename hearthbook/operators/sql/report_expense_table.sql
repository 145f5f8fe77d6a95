SELECT t.household_id,
       (row_number() OVER (PARTITION BY t.household_id ORDER BY t.amount DESC, transaction_id))::INTEGER
           AS position,
       strftime(transaction_date, '%m/%d') AS date, coalesce(left(merchant, 25), 'N/A') AS merchant,
       category_name AS category, format('${:,.2f}', t.amount::DOUBLE) AS amount
FROM ledger_transactions t JOIN categories USING (category_id)
WHERE transaction_type = 'debit' AND strftime(transaction_date, '%Y-%m') = '2025-10'
QUALIFY position <= 10
