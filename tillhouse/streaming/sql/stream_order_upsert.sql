-- uses: orders_latest_state
SELECT * EXCLUDE (dt)
FROM orders_latest_state JOIN (SELECT order_id, count(*) AS delivery_cnt FROM ods_order
    GROUP BY order_id) USING (order_id)
