SELECT table_name[:3] AS layer, table_name, if(layer = 'ods', 'text', 'orc') AS file_format,
    table_name NOT LIKE 'dwd_dim%' AS is_partitioned, column_cnt, row_cnt
FROM (
    SELECT 'ods_order', 8, count(*) FROM ods_order
    UNION ALL SELECT 'ods_user', 7, count(*) FROM ods_user
    UNION ALL SELECT 'ods_product', 6, count(*) FROM ods_product
    UNION ALL SELECT 'ods_category', 4, count(*) FROM ods_category
    UNION ALL VALUES ('dwd_dim_category', 6, 0), ('dwd_dim_user', 10, 0), ('dwd_dim_product', 10, 0),
        ('dwd_fact_order', 9, 0), ('dws_user_daily_summary', 9, 0), ('dws_product_daily_sales', 8, 0),
        ('ads_daily_kpi', 10, 0)
) AS expected (table_name, column_cnt, row_cnt)
