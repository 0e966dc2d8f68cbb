-- uses: counted_orders
WITH ranked AS (
    SELECT order_day, product_id, count(*) AS pay_cnt, sum(order_amount)::DECIMAL(18, 2) AS pay_amount,
        row_number() OVER (PARTITION BY order_day ORDER BY sum(order_amount) DESC, product_id) AS place
    FROM counted_orders
    WHERE is_paid AND product_id IS NOT NULL
    GROUP BY order_day, product_id
)
SELECT t.order_day, t.place::INTEGER AS sales_rank, t.product_id, t.pay_cnt, t.pay_amount, y.place AS previous_rank
FROM ranked t
LEFT JOIN ranked y ON y.product_id = t.product_id AND y.order_day = t.order_day - 1
WHERE t.place <= 10
