-- One row per user and load.
FROM ods_user
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, dt
    ORDER BY user_name DESC NULLS LAST, gender DESC NULLS LAST, city DESC NULLS LAST,
        province DESC NULLS LAST, register_time DESC NULLS LAST
) = 1
