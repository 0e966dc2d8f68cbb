-- uses: counted_orders
WITH orders AS (
    SELECT *, unnest(['week', 'month']) AS grain, min(order_day) OVER (PARTITION BY user_id) AS first_day
    FROM counted_orders
)
SELECT grain, date_trunc(grain, order_day)::DATE AS period_start, count(DISTINCT user_id) AS active_user_cnt,
    count(DISTINCT user_id) FILTER (order_day = first_day) AS new_user_cnt,
    count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    count(*) FILTER (is_paid) AS pay_cnt, sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount,
    ((20000 * pay_cnt + order_cnt) // (2 * order_cnt) * 0.0001)::DECIMAL(8, 4) AS pay_rate,
    (((200 * sum(order_amount))::HUGEINT + order_cnt) // (2 * order_cnt) * 0.01)::DECIMAL(10, 2) AS avg_order_amount,
    ((20000 * count(*) FILTER (order_status = 5) + order_cnt) // (2 * order_cnt) * 0.0001)::DECIMAL(8, 4) AS cancel_rate
FROM orders
GROUP BY grain, period_start
