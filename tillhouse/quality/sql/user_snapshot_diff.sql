-- uses: user_states
SELECT user_id,
    CASE WHEN a.dt IS NULL THEN 'added' WHEN b.dt IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    if(change_type = 'changed', concat_ws(
        ',',
        if(a.user_name IS DISTINCT FROM b.user_name, 'user_name', NULL),
        if(a.gender IS DISTINCT FROM b.gender, 'gender', NULL),
        if(a.city IS DISTINCT FROM b.city, 'city', NULL),
        if(a.province IS DISTINCT FROM b.province, 'province', NULL),
        if(a.register_time IS DISTINCT FROM b.register_time, 'register_time', NULL)
    ), NULL) AS changed_columns
FROM (FROM user_states WHERE dt = (SELECT min(dt) FROM ods_user)) a
FULL JOIN (FROM user_states WHERE dt = (SELECT max(dt) FROM ods_user)) b USING (user_id)
WHERE changed_columns IS DISTINCT FROM ''
