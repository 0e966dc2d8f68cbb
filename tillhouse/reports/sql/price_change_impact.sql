-- uses: counted_orders
WITH changes AS (
    SELECT product_id, dt AS change_dt, lag(max(price)) OVER (PARTITION BY product_id ORDER BY dt) AS old_price,
        max(price) AS new_price
    FROM ods_product
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, dt
    QUALIFY old_price <> new_price
)
SELECT c.*,
    count(*) FILTER (order_day < change_dt::DATE) AS order_cnt_before,
    sum(if(order_day < change_dt::DATE, order_amount, 0))::DECIMAL(18, 2) AS order_amount_before,
    count(*) FILTER (order_day >= change_dt::DATE) AS order_cnt_after,
    sum(if(order_day >= change_dt::DATE, order_amount, 0))::DECIMAL(18, 2) AS order_amount_after
FROM changes c
LEFT JOIN counted_orders o ON o.product_id = c.product_id AND order_day BETWEEN change_dt::DATE - 7
    AND change_dt::DATE + 6
GROUP BY ALL
