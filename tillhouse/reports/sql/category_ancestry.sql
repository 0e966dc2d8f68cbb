-- uses: category_walks
SELECT dt, category_id,
    CASE WHEN parent_id = 0 THEN 'rooted' WHEN list_contains(visited, parent_id) THEN 'cycle'
        ELSE 'orphan' END AS chain_status,
    if(parent_id = 0, visited[1], NULL) AS root_id,
    if(parent_id = 0, len(visited), NULL)::INTEGER AS depth,
    if(parent_id = 0, array_to_string(visited, '/'), NULL) AS id_path
FROM category_walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY dt, category_id)
