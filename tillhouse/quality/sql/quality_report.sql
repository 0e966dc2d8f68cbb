-- uses: checked_orders, load_calendar
WITH violations AS (
    SELECT dt, unnest(broken) AS rule_name FROM checked_orders
    UNION ALL
    SELECT dt, 'repeated_order_id' FROM ods_order
    WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dt, order_id) > 1
    UNION ALL SELECT dt, 'unknown_category' FROM ods_product ANTI JOIN ods_category USING (category_id, dt)
    UNION ALL SELECT dt, 'empty_load' FROM load_calendar ANTI JOIN ods_order USING (dt)
), rules AS (
    SELECT dt, unnest([
        'null_order_id', 'bad_amount', 'bad_status', 'unknown_user', 'unknown_product',
        'bad_create_time', 'bad_update_time', 'repeated_order_id', 'unknown_category', 'empty_load'
    ]) AS rule_name
    FROM load_calendar
)
SELECT dt, rule_name, count(violations.dt) AS violation_cnt, violation_cnt = 0 AS passed
FROM rules LEFT JOIN violations USING (dt, rule_name)
GROUP BY dt, rule_name
