-- uses: timely_rows
WITH placements AS (
    SELECT *, create_time > lag(create_time)
        OVER (PARTITION BY user_id ORDER BY create_time) + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT user_id, order_id, create_time FROM timely_rows WHERE user_id IS NOT NULL)
)
SELECT user_id, min(create_time) AS session_start, max(create_time) AS session_end, count(*) AS order_cnt
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY create_time) AS pauses
    FROM placements)
GROUP BY user_id, pauses
