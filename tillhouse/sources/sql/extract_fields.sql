-- Each record of the archived extracts as lists of its fields: as text, and where they have a number's shape.
WITH lines AS (
    SELECT 'order' AS subject, * FROM biz_order_csv UNION ALL SELECT 'user', * FROM biz_user_csv
    UNION ALL SELECT 'product', * FROM biz_product_csv UNION ALL SELECT 'category', * FROM biz_category_csv
), records AS (
    SELECT subject, dt, regexp_replace(line, '\r$', '') AS body FROM lines WHERE line_no <> 1
), fields AS (
    SELECT subject, dt, [
        nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), '\N')
        FOR f IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS texts
    FROM records
    WHERE body <> ''
)
SELECT *,
    [if(regexp_full_match(f, '[+-]?\d+'), f, NULL) FOR f IN texts] AS integers,
    [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)'), f, NULL) FOR f IN texts] AS decimals
FROM fields
