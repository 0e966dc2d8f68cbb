-- uses: extract_fields
SELECT try_cast(integers[1] AS BIGINT) AS user_id, texts[2] AS user_name, try_cast(integers[3] AS TINYINT) AS gender,
    texts[4] AS city, texts[5] AS province, texts[6] AS register_time, dt
FROM extract_fields
WHERE subject = 'user'
