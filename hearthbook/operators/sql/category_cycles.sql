WITH RECURSIVE above (category_id, ancestor) AS (
    SELECT category_id, parent_category_id FROM categories
    UNION
    SELECT above.category_id, c.parent_category_id
    FROM above JOIN categories c ON c.category_id = above.ancestor
)
SELECT category_id, household_id, category_name, min(ancestor) AS cycle_id,
       count(*)::INTEGER AS cycle_length, bool_or(ancestor = category_id) AS on_cycle
FROM categories JOIN above USING (category_id)
WHERE ancestor IN (SELECT ancestor FROM above WHERE ancestor = category_id)
GROUP BY category_id, household_id, category_name
