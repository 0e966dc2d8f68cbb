-- uses: fact_order_as_of, order_quarantine, valid_times, dim_user_history, dim_product_history
WITH held AS (
    SELECT q.* REPLACE (c.time_value AS create_time, t.time_value AS update_time),
        (SELECT min(dt) FROM ods_user u WHERE u.user_id = q.user_id) AS user_came,
        (SELECT min(dt) FROM ods_product p WHERE p.product_id = q.product_id) AS product_came
    FROM order_quarantine q
    LEFT JOIN valid_times c ON c.time_text = q.create_time
    LEFT JOIN valid_times t ON t.time_text = q.update_time
), dated AS (
    SELECT *, if(reason LIKE 'unknown%' AND user_came || product_came IS NOT NULL, greatest(user_came, product_came), NULL) AS due
    FROM held
)
SELECT *, NULL::VARCHAR AS reason FROM fact_order_as_of
UNION ALL
SELECT (SELECT count(*) FROM fact_order_as_of f WHERE f.dt = due) + row_number() OVER (
        PARTITION BY due
        ORDER BY order_id, user_sk, product_sk, order_amount, order_status, create_time NULLS FIRST, update_time NULLS FIRST
    ), order_id, user_sk, product_sk, order_amount, order_status, create_time, update_time, due, NULL
FROM dated r
JOIN dim_user_history u ON u.user_id = r.user_id AND u.start_date <= due AND due < u.end_date
JOIN dim_product_history p ON p.product_id = r.product_id AND p.start_date <= due AND due < p.end_date
UNION ALL
SELECT NULL, order_id, NULL, NULL, order_amount, order_status, create_time, update_time, dt, reason FROM dated WHERE due IS NULL
