SELECT *, NULL::BIGINT AS last_change_id
FROM ledger_transactions ANTI JOIN transaction_changes USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at), change_id
FROM transaction_changes
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
    AND change_type <> 'delete'
