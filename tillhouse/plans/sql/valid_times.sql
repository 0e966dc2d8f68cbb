-- Every delivered time text that is valid, with its value.
SELECT time_text, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS time_value
FROM (
    SELECT create_time AS time_text FROM ods_order
    UNION SELECT update_time FROM ods_order
    UNION SELECT register_time FROM ods_user
)
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND time_text NOT LIKE '0000%'
