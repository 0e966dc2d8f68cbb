SELECT order_id, user_id, product_id, order_amount, dt, greatest(user_dt, product_dt) AS release_dt,
    (release_dt::DATE - dt::DATE)::INTEGER AS wait_days,
    CASE WHEN user_dt > dt AND product_dt > dt THEN 'both' WHEN user_dt > dt THEN 'user'
        ELSE 'product' END AS waited_for
FROM ods_order
JOIN (SELECT user_id, min(dt) AS user_dt FROM ods_user GROUP BY user_id) USING (user_id)
JOIN (SELECT product_id, min(dt) AS product_dt FROM ods_product GROUP BY product_id) USING (product_id)
WHERE order_id IS NOT NULL AND order_amount > 0 AND order_status BETWEEN 1 AND 5 AND (user_dt > dt OR product_dt > dt)
