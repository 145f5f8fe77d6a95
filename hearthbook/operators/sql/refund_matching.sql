WITH refunds AS (
    SELECT t.* FROM ledger_transactions t JOIN categories USING (category_id)
    WHERE transaction_type = 'credit' AND amount > 0 AND category_type = 'expense'
),
debits AS (SELECT * FROM ledger_transactions WHERE transaction_type = 'debit')
SELECT r.transaction_id, r.household_id, r.amount, d.transaction_id AS purchase_id,
       d.amount AS purchase_amount, (r.transaction_date - d.transaction_date)::INTEGER AS days_to_refund
FROM refunds r
LEFT JOIN debits d
       ON d.account_id = r.account_id AND d.merchant = r.merchant AND d.amount >= r.amount
      AND d.transaction_date BETWEEN r.transaction_date - 90 AND r.transaction_date
QUALIFY row_number() OVER (
    PARTITION BY r.transaction_id ORDER BY purchase_amount, days_to_refund, purchase_id DESC
) = 1
