-- uses: valid_extract_orders, ods_land_users, ods_land_products, ods_land_categories
WITH facts AS (
    SELECT *, min(placed_on) OVER (PARTITION BY user_row) = dt AS is_new
    FROM valid_extract_orders
    JOIN (SELECT user_id, dt, row_number() OVER () AS user_row FROM ods_land_users) USING (user_id, dt)
    JOIN (FROM ods_land_products LEFT JOIN ods_land_categories USING (category_id, dt)) USING (product_id, dt)
), days AS (
    SELECT dt, count(DISTINCT user_row) AS dau, count(DISTINCT user_row) FILTER (is_new) AS new_user_cnt,
        count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
        count(*) FILTER (is_paid) AS pay_cnt, sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount,
        ((20000 * pay_cnt + order_cnt) // (2 * order_cnt) * 0.0001)::DECIMAL(8, 4) AS pay_rate,
        (((200 * sum(order_amount))::HUGEINT + order_cnt) // (2 * order_cnt) * 0.01)::DECIMAL(10, 2)
            AS avg_order_amount,
        ((20000 * count(*) FILTER (order_status = 5) + order_cnt) // (2 * order_cnt) * 0.0001)::DECIMAL(8, 4)
            AS cancel_rate
    FROM facts
    GROUP BY dt
)
SELECT * REPLACE (coalesce(dau, 0) AS dau, coalesce(new_user_cnt, 0) AS new_user_cnt)
FROM (SELECT min(dt) AS dt FROM biz_order_csv HAVING count(*) > 0) LEFT JOIN days USING (dt)
