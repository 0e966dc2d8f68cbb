-- uses: counted_orders, valid_times
WITH signups AS (
    SELECT user_id, min(time_value)::DATE AS register_day
    FROM ods_user JOIN valid_times ON time_text = register_time
    WHERE user_id IS NOT NULL AND time_value IS NOT NULL
    GROUP BY user_id
), waits AS (
    SELECT register_day,
        (SELECT min(order_day) FROM counted_orders o
            WHERE o.user_id = s.user_id AND order_day >= register_day) - register_day AS days
    FROM signups s
)
SELECT register_day, count(*) AS user_cnt, count(*) FILTER (days = 0) AS same_day_cnt,
    count(*) FILTER (days < 7) AS within_7d_cnt, count(days) AS ever_cnt,
    ((20000 * ever_cnt + user_cnt) // (2 * user_cnt) * 0.0001)::DECIMAL(8, 4) AS conversion_rate
FROM waits
GROUP BY register_day
