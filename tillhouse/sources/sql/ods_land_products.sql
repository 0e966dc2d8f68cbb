-- uses: extract_fields
SELECT try_cast(integers[1] AS BIGINT) AS product_id, texts[2] AS product_name,
    try_cast(integers[3] AS BIGINT) AS category_id, try_cast(decimals[4] AS DECIMAL(10, 2)) AS price,
    texts[5] AS brand, dt
FROM extract_fields
WHERE subject = 'product'
