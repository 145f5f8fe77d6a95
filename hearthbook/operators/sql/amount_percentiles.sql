SELECT category_id, c.household_id, category_name, count(*) AS debit_count,
       quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
       quantile_cont(amount::DOUBLE, 0.75) AS p75, quantile_cont(amount::DOUBLE, 0.95) AS p95
FROM ledger_transactions JOIN categories c USING (category_id)
WHERE transaction_type = 'debit'
GROUP BY ALL
