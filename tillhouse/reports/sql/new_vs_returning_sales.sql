-- uses: counted_orders
SELECT order_day, if(order_day = first_day, 'new', 'returning') AS user_type,
    count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount, count(DISTINCT user_id) AS buyer_cnt
FROM (SELECT *, min(order_day) OVER (PARTITION BY user_id) AS first_day FROM counted_orders WHERE user_id IS NOT NULL)
GROUP BY ALL
