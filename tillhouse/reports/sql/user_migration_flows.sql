-- uses: user_states
SELECT dt[:7] AS move_month, from_province, province AS to_province, count(*) AS move_cnt,
    count(DISTINCT user_id) AS user_cnt
FROM (SELECT *, lag(province) OVER (PARTITION BY user_id ORDER BY dt) AS from_province FROM user_states
    WHERE province <> '')
WHERE from_province <> province
GROUP BY ALL
