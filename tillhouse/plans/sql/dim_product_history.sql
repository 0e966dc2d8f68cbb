-- uses: product_states
SELECT row_number() OVER (ORDER BY dt, product_id) AS product_sk, * EXCLUDE (dt, tracked), dt AS start_date,
    lead(dt, 1, '9999-12-31') OVER by_date AS end_date, (lead(dt) OVER by_date IS NULL)::TINYINT AS is_current
FROM (
    SELECT *, row(product_name, category_id, category_name, brand, price) AS tracked
    FROM product_states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY dt)
)
WINDOW by_date AS (PARTITION BY product_id ORDER BY dt)
