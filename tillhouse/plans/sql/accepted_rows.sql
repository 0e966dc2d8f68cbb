-- The order rows that become facts.
-- uses: typed_orders
SELECT *, order_status IN (2, 3, 4) AS is_paid
FROM typed_orders o
WHERE order_id IS NOT NULL AND order_amount > 0 AND order_status BETWEEN 1 AND 5
    AND EXISTS (FROM ods_user u WHERE u.user_id = o.user_id AND u.dt <= o.dt)
    AND EXISTS (FROM ods_product p WHERE p.product_id = o.product_id AND p.dt <= o.dt)
