-- Every path upwards from a category that visits no category twice, per load.
WITH RECURSIVE nodes AS (
    SELECT dt, category_id, max(parent_id) AS parent_id FROM ods_category WHERE category_id IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT dt, category_id, [category_id] AS visited, parent_id FROM nodes
    UNION ALL
    SELECT w.dt, w.category_id, list_prepend(n.category_id, w.visited), n.parent_id
    FROM walks w JOIN nodes n ON n.dt = w.dt AND n.category_id = w.parent_id
    WHERE w.parent_id <> 0 AND NOT list_contains(w.visited, n.category_id)
)
FROM walks
