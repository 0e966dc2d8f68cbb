-- uses: dim_user_history, current_users
SELECT user_id, v.user_name, v.gender, v.city, v.province, c.city AS current_city, c.province AS current_province,
    v.city IS DISTINCT FROM c.city OR v.province IS DISTINCT FROM c.province AS has_moved
FROM dim_user_history v JOIN current_users c USING (user_id)
WHERE start_date <= '2024-02-15' AND '2024-02-15' < end_date
