WITH days AS (
    SELECT account_id, transaction_date AS balance_date,
           sum(if(transaction_type = 'credit', amount, -amount)) AS net_flow
    FROM ledger_transactions WHERE transaction_date <= DATE '2025-10-24' GROUP BY ALL
)
SELECT account_id, household_id, balance_date, net_flow,
       current_balance + net_flow
           - sum(net_flow) OVER (PARTITION BY account_id ORDER BY balance_date DESC) AS closing_balance
FROM days JOIN accounts USING (account_id)
