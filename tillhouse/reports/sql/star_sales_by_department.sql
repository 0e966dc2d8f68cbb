-- uses: orders_latest_state, dim_user_history, dim_product_history, current_categories
WITH orders AS (
    SELECT *, order_status IN (2, 3, 4) AS is_paid,
        greatest(dt, (SELECT min(dt) FROM ods_user)) AS user_dt,
        greatest(dt, (SELECT min(dt) FROM ods_product)) AS product_dt
    FROM orders_latest_state
    WHERE order_id IS NOT NULL AND order_amount > 0 AND order_status BETWEEN 1 AND 5
)
SELECT o.dt[:7] AS order_month, province, coalesce(parent.category_name, '无') AS department,
    count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount, count(DISTINCT o.user_id) AS buyer_cnt
FROM orders o
JOIN dim_user_history u ON u.user_id = o.user_id AND u.start_date <= user_dt AND user_dt < u.end_date
JOIN dim_product_history p ON p.product_id = o.product_id AND p.start_date <= product_dt AND product_dt < p.end_date
LEFT JOIN current_categories c ON c.category_id = p.category_id
LEFT JOIN current_categories parent ON parent.category_id = c.parent_id
GROUP BY ALL
