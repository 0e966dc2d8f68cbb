WITH cells AS (
    SELECT 'ods_order' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_order) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ods_user', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_user) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ods_product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_product) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ods_category', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_category) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_cnt, count(*) - count(cell) AS null_cnt,
    count(DISTINCT cell) AS distinct_cnt,
    if(is_number, arg_min(cell, try_cast(cell AS DECIMAL(21, 2))), min(cell)) AS min_value,
    if(is_number, arg_max(cell, try_cast(cell AS DECIMAL(21, 2))), max(cell)) AS max_value,
    if(is_number, NULL, max(length(cell)))::INTEGER AS max_length
FROM (SELECT *, regexp_matches(column_name, '_id$|amount|status|gender|price') AS is_number FROM cells)
GROUP BY table_name, column_name, is_number
