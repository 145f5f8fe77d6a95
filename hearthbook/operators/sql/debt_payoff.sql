WITH RECURSIVE months AS (
    SELECT debt_id, 0 AS month_no, NULL::DECIMAL(22, 2) AS opening_balance,
           NULL::DECIMAL(22, 2) AS interest, NULL::DECIMAL(22, 2) AS payment,
           current_balance::DECIMAL(22, 2) AS closing_balance
    FROM debts WHERE is_active
    UNION ALL
    SELECT debt_id, month_no + 1, closing_balance,
           round((closing_balance * interest_rate / 12)::DECIMAL(30, 9), 2) AS charged,
           least(minimum_payment, closing_balance + charged) AS paid, closing_balance + charged - paid
    FROM months JOIN debts USING (debt_id)
    WHERE closing_balance > 0 AND month_no < 600 AND (month_no = 0 OR closing_balance < opening_balance)
),
schedule AS (
    SELECT debt_id, household_id, month_no,
           least(first_day + coalesce(payment_due_day, 1) - 1, last_day(first_day)) AS due_date,
           opening_balance, interest, payment, closing_balance
    FROM (SELECT *, (DATE '2025-10-01' + to_months(month_no))::DATE AS first_day FROM months)
    JOIN debts USING (debt_id)
    WHERE month_no > 0
)
SELECT debt_id, household_id, min(closing_balance) = 0 AS paid_off,
       if(paid_off, max(month_no), NULL) AS months, if(paid_off, max(due_date), NULL) AS payoff_date,
       if(paid_off, sum(interest), NULL) AS total_interest,
       max(opening_balance) + total_interest AS total_paid
FROM schedule
GROUP BY debt_id, household_id
