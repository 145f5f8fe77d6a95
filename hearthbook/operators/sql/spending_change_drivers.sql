WITH debits AS (
    SELECT *, transaction_date BETWEEN '2025-01-01' AND '2025-10-24' AS is_current,
           transaction_date BETWEEN '2024-01-01' AND '2024-10-24' AS is_prior
    FROM ledger_transactions WHERE transaction_type = 'debit'
),
totals AS (
    SELECT household_id, merchant,
           sum(if(is_current, amount, 0)) AS spend, sum(if(is_prior, amount, 0)) AS prior_spend,
           count(*) FILTER (is_current) AS debit_count, count(*) FILTER (is_prior) AS prior_count,
           spend - prior_spend AS spend_change,
           (debit_count - prior_count) * (prior_spend * 100)::HUGEINT AS cents
    FROM debits GROUP BY household_id, merchant
)
SELECT household_id,
       row_number() OVER (
           PARTITION BY household_id ORDER BY abs(spend_change) DESC, merchant NULLS LAST
       )::INTEGER AS position,
       merchant, spend, prior_spend, debit_count, prior_count, spend_change,
       if(prior_count = 0, spend_change,
          (sign(cents) * ((2 * abs(cents) + prior_count) // (2 * prior_count)))::DECIMAL(30, 0) * 0.01
       ) AS frequency_effect,
       spend_change - frequency_effect AS price_effect
FROM totals WHERE spend_change <> 0
QUALIFY position <= 10
