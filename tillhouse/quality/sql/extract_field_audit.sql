-- uses: extract_fields
WITH cells AS (
    SELECT dt, place, texts[place] AS cell, CASE
        WHEN place <= 3 THEN try_cast(integers[place] AS BIGINT) IS NOT NULL
        WHEN place = 4 THEN try_cast(decimals[place] AS DECIMAL(10, 2)) IS NOT NULL
        WHEN place = 5 THEN try_cast(integers[place] AS TINYINT) IS NOT NULL
        ELSE try_strptime(cell, '%Y-%m-%d %H:%M:%S')::VARCHAR IS NOT DISTINCT FROM cell
    END AS is_valid
    FROM (SELECT *, unnest(range(1, 8)) AS place FROM extract_fields WHERE subject = 'order')
)
SELECT dt,
    ['order_id', 'user_id', 'product_id', 'order_amount', 'order_status', 'create_time', 'update_time'][place]
        AS field_name,
    count(*) AS line_cnt, count(*) - count(cell) AS missing_cnt, count(cell) FILTER (NOT is_valid) AS malformed_cnt
FROM cells
GROUP BY dt, place
