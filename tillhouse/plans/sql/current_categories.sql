-- One row per category of the newest list.
FROM ods_category
WHERE dt = (SELECT max(dt) FROM ods_category) AND category_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY category_id ORDER BY category_name DESC NULLS LAST, parent_id DESC NULLS LAST) = 1
