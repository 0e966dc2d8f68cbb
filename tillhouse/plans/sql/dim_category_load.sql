WITH listed AS (FROM ods_category WHERE dt = (SELECT max(dt) FROM ods_category))
SELECT child.category_id AS category_sk, child.* EXCLUDE (dt),
    coalesce(parent.category_name, '无') AS parent_name, if(child.parent_id = 0, 1, 2)::TINYINT AS level
FROM listed child
LEFT JOIN listed parent ON parent.category_id = child.parent_id
