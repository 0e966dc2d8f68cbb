-- uses: typed_orders, dim_user_initial_load, dim_product_initial_load
SELECT
    row_number() OVER (
        PARTITION BY dt
        ORDER BY order_id, user_sk, product_sk, order_amount, order_status, create_time NULLS FIRST,
            update_time NULLS FIRST
    ) AS order_sk,
    order_id, user_sk, product_sk, order_amount, order_status, create_time, update_time, dt
FROM typed_orders JOIN dim_user_initial_load USING (user_id) JOIN dim_product_initial_load USING (product_id)
WHERE order_id IS NOT NULL AND order_amount > 0 AND order_status BETWEEN 1 AND 5
