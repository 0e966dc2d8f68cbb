-- uses: counted_orders
SELECT user_id, count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    count(*) FILTER (is_paid) AS pay_cnt, sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount,
    count(*) FILTER (order_status = 5) AS cancel_cnt, count(DISTINCT order_day) AS active_day_cnt,
    min(create_time)::VARCHAR AS first_order_time, max(create_time)::VARCHAR AS last_order_time
FROM counted_orders
WHERE user_id IS NOT NULL
GROUP BY user_id
