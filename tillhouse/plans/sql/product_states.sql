-- One row per product and load, with that load's category name.
SELECT product_id, product_name, category_id,
    coalesce(
        (SELECT max(c.category_name) FROM ods_category c WHERE c.category_id = p.category_id AND c.dt = p.dt), '未知'
    ) AS category_name,
    brand, price, dt
FROM ods_product p
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, dt
    ORDER BY product_name DESC NULLS LAST, category_id DESC NULLS LAST, price DESC NULLS LAST, brand DESC NULLS LAST
) = 1
