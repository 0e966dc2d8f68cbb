-- uses: counted_orders
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, user_id, product_id, order_amount,
    date_diff('second', lag(create_time) OVER alike, create_time) AS gap_seconds
FROM counted_orders
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
WINDOW alike AS (PARTITION BY user_id, product_id, order_amount ORDER BY create_time, order_id)
QUALIFY gap_seconds <= 60
