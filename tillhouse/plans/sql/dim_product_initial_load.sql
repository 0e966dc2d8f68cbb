SELECT
    row_number() OVER (
        ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category_name,
            brand NULLS FIRST, price NULLS FIRST
    ) AS product_sk,
    * EXCLUDE (dt), dt AS start_date, '9999-12-31' AS end_date, 1::TINYINT AS is_current
FROM (
    SELECT product_id, product_name, category_id, coalesce(category_name, '未知') AS category_name, brand, price, dt
    FROM ods_product LEFT JOIN ods_category USING (category_id, dt)
)
WHERE dt = (SELECT max(dt) FROM ods_product)
