SELECT household_id, merchant,
       (row_number() OVER (PARTITION BY household_id ORDER BY sum(amount) DESC, merchant))::INTEGER
           AS position,
       count(*) AS transaction_count, sum(amount) AS total_spent,
       round(avg(amount)::DECIMAL(30, 9), 2) AS avg_transaction
FROM ledger_transactions WHERE transaction_type = 'debit' AND merchant IS NOT NULL
GROUP BY household_id, merchant HAVING transaction_count >= 3
QUALIFY position <= 20
