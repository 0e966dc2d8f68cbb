-- uses: user_states
SELECT row_number() OVER (ORDER BY dt, user_id) AS user_sk, * EXCLUDE (dt, tracked), dt AS start_date,
    lead(dt, 1, '9999-12-31') OVER by_date AS end_date, (lead(dt) OVER by_date IS NULL)::TINYINT AS is_current
FROM (
    SELECT *, row(user_name, gender, city, province, register_time) AS tracked
    FROM user_states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY dt)
)
WINDOW by_date AS (PARTITION BY user_id ORDER BY dt)
