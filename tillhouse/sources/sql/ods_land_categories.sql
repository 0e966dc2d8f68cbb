-- uses: extract_fields
SELECT try_cast(integers[1] AS BIGINT) AS category_id, texts[2] AS category_name,
    try_cast(integers[3] AS BIGINT) AS parent_id, dt
FROM extract_fields
WHERE subject = 'category'
