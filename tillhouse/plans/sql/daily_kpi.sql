-- Quotients are rounded half up in whole numbers, because dividing decimals would go through doubles.
-- uses: accepted_rows, load_calendar
WITH facts AS (
    SELECT *, (min(create_time) OVER (PARTITION BY user_id ORDER BY dt))::DATE::VARCHAR = dt AS is_new
    FROM accepted_rows
), days AS (
    SELECT dt, count(DISTINCT user_id) AS dau, count(DISTINCT user_id) FILTER (is_new) AS new_user_cnt,
        count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
        count(*) FILTER (is_paid) AS pay_cnt, sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount,
        ((20000 * pay_cnt + order_cnt) // (2 * order_cnt) * 0.0001)::DECIMAL(8, 4) AS pay_rate,
        (((200 * sum(order_amount))::HUGEINT + order_cnt) // (2 * order_cnt) * 0.01)::DECIMAL(10, 2)
            AS avg_order_amount,
        ((20000 * count(*) FILTER (order_status = 5) + order_cnt) // (2 * order_cnt) * 0.0001)::DECIMAL(8, 4)
            AS cancel_rate
    FROM facts
    GROUP BY dt
)
SELECT * EXCLUDE (day) REPLACE (coalesce(dau, 0) AS dau, coalesce(new_user_cnt, 0) AS new_user_cnt)
FROM load_calendar LEFT JOIN days USING (dt)
