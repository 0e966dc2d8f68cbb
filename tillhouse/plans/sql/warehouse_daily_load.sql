-- uses: valid_extract_orders, ods_land_users, ods_land_products
WITH facts AS (
    SELECT *, min(placed_on) OVER (PARTITION BY user_id ORDER BY dt) = dt AS is_new
    FROM valid_extract_orders o
    WHERE EXISTS (FROM ods_land_users u WHERE u.user_id = o.user_id AND u.dt <= o.dt)
        AND EXISTS (FROM ods_land_products p WHERE p.product_id = o.product_id AND p.dt <= o.dt)
), days AS (
    SELECT dt, count(DISTINCT user_id) AS dau, count(DISTINCT user_id) FILTER (is_new) AS new_user_cnt,
        count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
        count(*) FILTER (is_paid) AS pay_cnt, sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount,
        ((20000 * pay_cnt + order_cnt) // (2 * order_cnt) * 0.0001)::DECIMAL(8, 4) AS pay_rate,
        (((200 * sum(order_amount))::HUGEINT + order_cnt) // (2 * order_cnt) * 0.01)::DECIMAL(10, 2)
            AS avg_order_amount,
        ((20000 * count(*) FILTER (order_status = 5) + order_cnt) // (2 * order_cnt) * 0.0001)::DECIMAL(8, 4)
            AS cancel_rate
    FROM facts
    GROUP BY dt
), run_dates AS (
    SELECT dt FROM biz_order_csv UNION SELECT dt FROM biz_user_csv
    UNION SELECT dt FROM biz_product_csv UNION SELECT dt FROM biz_category_csv
)
SELECT * REPLACE (coalesce(dau, 0) AS dau, coalesce(new_user_cnt, 0) AS new_user_cnt)
FROM run_dates LEFT JOIN days USING (dt)
