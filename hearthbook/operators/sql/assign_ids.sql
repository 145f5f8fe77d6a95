SELECT DISTINCT line_id, household_id, dense_rank() OVER (ORDER BY line_id) AS assigned_id
FROM transaction_imports
