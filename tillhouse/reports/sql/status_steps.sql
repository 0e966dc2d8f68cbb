-- Each distinct state of an order, with the state before it.
-- uses: typed_orders
SELECT *, lag(order_status) OVER in_turn AS from_status, lag(update_time) OVER in_turn AS from_time
FROM (
    SELECT DISTINCT order_id, update_time, order_status
    FROM typed_orders
    WHERE order_id IS NOT NULL AND order_status BETWEEN 1 AND 5 AND update_time IS NOT NULL
)
WINDOW in_turn AS (PARTITION BY order_id ORDER BY update_time, order_status)
