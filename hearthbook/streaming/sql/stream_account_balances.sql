WITH merged AS (
    SELECT * FROM ledger_transactions ANTI JOIN transaction_changes USING (transaction_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at) FROM transaction_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
),
original AS (
    SELECT account_id, sum(if(transaction_type = 'credit', amount, -amount)) AS flow_before
    FROM ledger_transactions GROUP BY ALL
)
SELECT account_id, a.household_id,
       coalesce(sum(if(transaction_type = 'credit', amount, -amount)), 0) AS net_flow,
       count(transaction_id) AS transaction_count, max(transaction_date) AS last_transaction_date,
       current_balance + net_flow - coalesce(flow_before, 0) AS live_balance
FROM accounts a LEFT JOIN original USING (account_id) LEFT JOIN merged USING (account_id)
GROUP BY account_id, a.household_id, current_balance, flow_before
