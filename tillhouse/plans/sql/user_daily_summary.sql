-- uses: versioned_facts
SELECT dt, user_id, user_sk, count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    count(*) FILTER (is_paid) AS pay_cnt, sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount,
    count(*) FILTER (order_status = 5) AS cancel_cnt,
    (min(min(create_time)) OVER so_far)::DATE::VARCHAR AS first_order_date,
    (max(max(create_time)) OVER so_far)::DATE::VARCHAR AS last_order_date,
    min(create_time)::VARCHAR AS day_first_time, max(create_time)::VARCHAR AS day_last_time
FROM versioned_facts
GROUP BY dt, user_id, user_sk
WINDOW so_far AS (PARTITION BY user_id ORDER BY dt)
