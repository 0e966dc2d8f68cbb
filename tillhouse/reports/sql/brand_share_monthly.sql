-- uses: counted_orders, current_products
WITH brands AS (
    SELECT strftime(order_day, '%Y-%m') AS order_month, category_id, brand, (100 * sum(order_amount))::HUGEINT AS cents
    FROM counted_orders JOIN current_products USING (product_id)
    WHERE is_paid
    GROUP BY ALL
)
SELECT order_month, category_id, brand, (cents * 0.01)::DECIMAL(18, 2) AS pay_amount,
    ((20000 * cents + sum(cents) OVER rivals) // (2 * sum(cents) OVER rivals) * 0.0001)::DECIMAL(8, 4) AS share,
    (rank() OVER (rivals ORDER BY cents DESC))::INTEGER AS brand_rank
FROM brands
WINDOW rivals AS (PARTITION BY order_month, category_id)
