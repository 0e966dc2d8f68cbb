-- uses: counted_orders
WITH sales AS (
    SELECT product_id, sum(order_amount)::DECIMAL(18, 2) AS pay_amount
    FROM counted_orders
    WHERE is_paid AND product_id IS NOT NULL
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(pay_amount) OVER best AS covered,
        sum(pay_amount) OVER () AS total
    FROM sales
    WINDOW best AS (ORDER BY pay_amount DESC, product_id)
)
SELECT product_id, pay_amount, sales_rank, covered::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN covered - pay_amount < 0.8 * total THEN 'A' WHEN covered - pay_amount < 0.95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
