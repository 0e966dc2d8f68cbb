-- uses: versioned_facts
SELECT
    row_number() OVER (
        PARTITION BY dt
        ORDER BY order_id, user_sk, product_sk, order_amount, order_status, create_time NULLS FIRST,
            update_time NULLS FIRST
    ) AS order_sk,
    order_id, user_sk, product_sk, order_amount, order_status, create_time, update_time, dt
FROM versioned_facts
