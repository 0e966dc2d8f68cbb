-- uses: counted_orders, load_calendar
WITH daily AS (
    SELECT order_day, sum(order_amount) AS amount FROM counted_orders GROUP BY order_day
)
SELECT day AS order_day, sum(if(d.order_day = day, amount, 0))::DECIMAL(18, 2) AS order_amount,
    order_amount::DOUBLE / sum(amount) FILTER (d.order_day = day - 1) - 1 AS day_growth,
    order_amount::DOUBLE / sum(amount) FILTER (d.order_day = day - 7) - 1 AS week_growth,
    (((200 * sum(if(d.order_day > day - 7, amount, 0)))::HUGEINT + 7) // 14 * 0.01)::DECIMAL(18, 2) AS avg_7d,
    sum(if(d.order_day >= date_trunc('month', day), amount, 0))::DECIMAL(18, 2) AS month_to_date
FROM load_calendar LEFT JOIN daily d ON d.order_day <= day
GROUP BY day
