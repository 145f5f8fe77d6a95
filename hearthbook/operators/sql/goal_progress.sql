SELECT * EXCLUDE (is_active, created_at), target_amount - current_amount AS amount_remaining,
       round((100 * current_amount / nullif(target_amount, 0))::DECIMAL(30, 9), 2) AS pct_complete,
       (target_date - DATE '2025-10-24')::INTEGER AS days_remaining,
       if(days_remaining > 0, round((amount_remaining * 30 / days_remaining)::DECIMAL(30, 7), 2), 0)
           AS monthly_savings_needed
FROM financial_goals WHERE is_active
