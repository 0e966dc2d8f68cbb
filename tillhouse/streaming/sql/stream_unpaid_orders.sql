-- uses: typed_orders
SELECT order_id, min(create_time) + INTERVAL 24 HOUR AS deadline,
    min(update_time) FILTER (order_status > 1) AS resolved_at,
    first(order_status ORDER BY update_time, order_status) FILTER (order_status > 1) AS resolved_status
FROM typed_orders
WHERE order_id IS NOT NULL AND order_status BETWEEN 1 AND 5 AND create_time IS NOT NULL AND update_time IS NOT NULL
GROUP BY order_id
HAVING min(order_status) = 1 AND deadline < (SELECT max(dt)::DATE + 1 FROM ods_order)
    AND (resolved_at IS NULL OR resolved_at > deadline)
