SELECT row_number() OVER (ORDER BY category_id) AS budget_id, household_id, category_id,
       'monthly' AS budget_period, budget_amount, DATE '2025-10-01' AS start_date,
       NULL::DATE AS end_date, true AS is_active
FROM categories JOIN budget_templates USING (category_name)
WHERE parent_category_id IS NOT NULL
