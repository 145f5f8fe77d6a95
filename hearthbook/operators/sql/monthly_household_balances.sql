WITH counted AS (SELECT * FROM accounts WHERE is_active AND current_balance IS NOT NULL),
flows AS (
    SELECT a.household_id, date_trunc('month', transaction_date)::DATE AS month,
           sum(if(transaction_type = 'credit', amount, -amount)) AS flow
    FROM ledger_transactions JOIN counted a USING (account_id)
    WHERE transaction_date <= DATE '2025-10-24' GROUP BY ALL
),
held AS (SELECT household_id, sum(current_balance) AS balance FROM counted GROUP BY ALL),
calendar AS (
    SELECT household_id, balance,
           unnest(range(least(min(flows.month), DATE '2025-10-01'), DATE '2025-11-01',
                        INTERVAL 1 MONTH))::DATE AS month
    FROM held LEFT JOIN flows USING (household_id) GROUP BY household_id, balance
)
SELECT household_id, c.month, sum(if(f.month = c.month, flow, 0)) AS net_flow,
       balance - sum(if(f.month > c.month, flow, 0)) AS closing_balance
FROM calendar c LEFT JOIN flows f USING (household_id)
GROUP BY household_id, c.month, balance
