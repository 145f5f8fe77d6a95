WITH RECURSIVE placed (category_id, names) AS (
    SELECT category_id, [category_name] FROM categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.category_id, list_append(placed.names, child.category_name)
    FROM placed JOIN categories child ON child.parent_category_id = placed.category_id
)
SELECT category_id, household_id, category_name, parent_category_id, category_type,
       array_to_string(names, ' > ') AS full_path, (len(names) - 1)::INTEGER AS level
FROM categories JOIN placed USING (category_id)
