-- Raw order rows with the rules each one breaks, most basic first.
-- uses: valid_times
SELECT *, list_filter([
    if(order_id IS NULL, 'null_order_id', NULL),
    if(order_amount > 0, NULL, 'bad_amount'),
    if(order_status BETWEEN 1 AND 5, NULL, 'bad_status'),
    if(EXISTS (FROM ods_user u WHERE u.user_id = o.user_id AND u.dt <= o.dt), NULL, 'unknown_user'),
    if(EXISTS (FROM ods_product p WHERE p.product_id = o.product_id AND p.dt <= o.dt), NULL, 'unknown_product'),
    if(create_time IN (SELECT time_text FROM valid_times WHERE time_value IS NOT NULL), NULL, 'bad_create_time'),
    if(update_time IN (SELECT time_text FROM valid_times WHERE time_value IS NOT NULL), NULL, 'bad_update_time')
], lambda name: name IS NOT NULL) AS broken
FROM ods_order o
