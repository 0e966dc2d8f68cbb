-- uses: counted_orders
WITH listed AS (
    SELECT product_id, min(dt) AS first_dt, (SELECT max(dt)::DATE FROM ods_order) AS today
    FROM ods_product
    WHERE product_id IN (SELECT product_id FROM ods_product WHERE dt = (SELECT max(dt) FROM ods_product))
    GROUP BY product_id
)
SELECT p.product_id, first_dt, max(order_day) AS last_sale_day, (today - max(order_day))::INTEGER AS idle_days
FROM listed p
LEFT JOIN counted_orders o ON o.product_id = p.product_id AND is_paid AND order_day <= today
WHERE first_dt::DATE <= today - 30
GROUP BY p.product_id, first_dt, today
HAVING count(*) FILTER (order_day >= today - 29) = 0
