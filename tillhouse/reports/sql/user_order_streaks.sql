-- uses: counted_orders
SELECT user_id, min(order_day) AS start_day, max(order_day) AS end_day, (end_day - start_day + 1)::INTEGER AS day_cnt,
    count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount
FROM (
    SELECT *, order_day - (dense_rank() OVER (PARTITION BY user_id ORDER BY order_day))::INTEGER AS streak
    FROM counted_orders
    WHERE user_id IS NOT NULL
)
GROUP BY user_id, streak
HAVING day_cnt >= 3
