SELECT transaction_id, t.household_id IS NOT NULL AS found, t.* EXCLUDE (transaction_id)
FROM (SELECT DISTINCT transaction_id FROM transaction_changes)
LEFT JOIN ledger_transactions t USING (transaction_id)
