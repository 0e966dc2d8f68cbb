-- Valid order rows loaded at most three days after the order was placed.
-- uses: typed_orders
FROM typed_orders
WHERE order_id IS NOT NULL AND order_amount > 0 AND order_status BETWEEN 1 AND 5
    AND dt::DATE - create_time::DATE BETWEEN 0 AND 3
