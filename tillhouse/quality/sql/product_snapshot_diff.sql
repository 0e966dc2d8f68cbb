-- uses: product_states
SELECT product_id,
    CASE WHEN a.dt IS NULL THEN 'added' WHEN b.dt IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    if(change_type = 'changed', concat_ws(
        ',',
        if(a.product_name IS DISTINCT FROM b.product_name, 'product_name', NULL),
        if(a.category_id IS DISTINCT FROM b.category_id, 'category_id', NULL),
        if(a.price IS DISTINCT FROM b.price, 'price', NULL),
        if(a.brand IS DISTINCT FROM b.brand, 'brand', NULL)
    ), NULL) AS changed_columns
FROM (FROM product_states WHERE dt = (SELECT min(dt) FROM ods_product)) a
FULL JOIN (FROM product_states WHERE dt = (SELECT max(dt) FROM ods_product)) b USING (product_id)
WHERE changed_columns IS DISTINCT FROM ''
