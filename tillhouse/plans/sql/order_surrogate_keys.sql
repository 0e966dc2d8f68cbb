WITH ids AS (
    SELECT order_id, min(dt) AS first_dt FROM ods_order WHERE order_id IS NOT NULL GROUP BY order_id
), issued AS (
    SELECT *, row_number() OVER (ORDER BY order_id) AS order_sk FROM ids
    WHERE first_dt < (SELECT max(dt) FROM ods_order)
)
FROM issued
UNION ALL
SELECT *, (SELECT count(*) FROM issued) + row_number() OVER (ORDER BY order_id)
FROM ids ANTI JOIN issued USING (order_id)
