-- uses: extract_fields
SELECT try_cast(integers[1] AS BIGINT) AS order_id, try_cast(integers[2] AS BIGINT) AS user_id,
    try_cast(integers[3] AS BIGINT) AS product_id, try_cast(decimals[4] AS DECIMAL(10, 2)) AS order_amount,
    try_cast(integers[5] AS TINYINT) AS order_status, texts[6] AS create_time, texts[7] AS update_time, dt
FROM extract_fields
WHERE subject = 'order'
