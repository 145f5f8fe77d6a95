SELECT budget_id, b.household_id, category_name, budget_amount, budget_period, start_date, is_active
FROM budgets b JOIN categories USING (category_id)
