SELECT change_id, transaction_id, household_id, (row_number() OVER versions)::INTEGER AS version_no,
       change_type, changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to,
       valid_to IS NULL AND change_type <> 'delete' AS is_current,
       account_id, category_id, transaction_date, amount
FROM (SELECT DISTINCT * FROM transaction_changes)
WINDOW versions AS (PARTITION BY transaction_id ORDER BY change_id)
