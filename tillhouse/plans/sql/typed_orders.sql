-- Raw order rows with bad times as null.
-- uses: valid_times
SELECT o.* REPLACE (c.time_value AS create_time, u.time_value AS update_time)
FROM ods_order o
LEFT JOIN valid_times c ON c.time_text = o.create_time
LEFT JOIN valid_times u ON u.time_text = o.update_time
