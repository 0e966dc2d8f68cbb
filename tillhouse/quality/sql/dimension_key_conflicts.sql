SELECT *, CASE WHEN business_id IS NULL THEN 'null_key' WHEN variant_cnt > 1 THEN 'conflict'
    ELSE 'repeat' END AS problem
FROM (
    SELECT 'ods_user', dt, user_id, count(*), count(DISTINCT r) FROM ods_user r GROUP BY dt, user_id
    UNION ALL SELECT 'ods_product', dt, product_id, count(*), count(DISTINCT r) FROM ods_product r
    GROUP BY dt, product_id
    UNION ALL SELECT 'ods_category', dt, category_id, count(*), count(DISTINCT r) FROM ods_category r
    GROUP BY dt, category_id
) AS ids (table_name, dt, business_id, row_cnt, variant_cnt)
WHERE business_id IS NULL OR row_cnt > 1
