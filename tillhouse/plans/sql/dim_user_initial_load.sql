SELECT
    row_number() OVER (
        ORDER BY user_id NULLS FIRST, user_name NULLS FIRST, gender NULLS FIRST, city NULLS FIRST,
            province NULLS FIRST, register_time NULLS FIRST
    ) AS user_sk,
    * EXCLUDE (dt), dt AS start_date, '9999-12-31' AS end_date, 1::TINYINT AS is_current
FROM ods_user
WHERE dt = (SELECT max(dt) FROM ods_user)
