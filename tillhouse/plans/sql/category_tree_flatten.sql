WITH members AS (
    SELECT root_no, 0 AS place, root_name AS category_name FROM category_tree
    UNION ALL SELECT root_no, generate_subscripts(children, 1), unnest(children) FROM category_tree
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY root_no, place) AS category_id FROM members
)
SELECT category_id, category_name, if(place = 0, 0, min(category_id) OVER (PARTITION BY root_no)) AS parent_id
FROM numbered
