-- Each order's rows, numbered from the latest.
-- uses: typed_orders
SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY update_time DESC NULLS LAST, dt DESC, user_id DESC NULLS LAST, product_id DESC NULLS LAST,
        order_amount DESC NULLS LAST, order_status DESC NULLS LAST, create_time DESC NULLS LAST
) AS staleness
FROM typed_orders
WHERE order_id IS NOT NULL
