-- uses: counted_orders, user_states
WITH located AS (
    SELECT o.*, province, city
    FROM counted_orders o
    JOIN user_states u ON u.user_id = o.user_id AND u.dt <= greatest(order_day::VARCHAR, (SELECT min(dt) FROM ods_user))
    QUALIFY u.dt = max(u.dt) OVER (PARTITION BY order_id)
)
SELECT ['city', 'province', NULL, 'total'][grouping(province, city) + 1] AS grain, province, city,
    count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount, count(DISTINCT user_id) AS buyer_cnt
FROM located
GROUP BY ROLLUP (province, city)
HAVING count(*) > 0
