-- uses: typed_orders
SELECT order_id, min(create_time) AS created_at,
    min(update_time) FILTER (order_status = 2) AS paid_at, min(update_time) FILTER (order_status = 3) AS shipped_at,
    min(update_time) FILTER (order_status = 4) AS completed_at,
    min(update_time) FILTER (order_status = 5) AS cancelled_at,
    date_diff('second', created_at, paid_at) AS seconds_to_pay,
    date_diff('second', created_at, completed_at) AS seconds_to_complete
FROM typed_orders
WHERE order_id IS NOT NULL AND order_status BETWEEN 1 AND 5
GROUP BY order_id
