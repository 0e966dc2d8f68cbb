-- Every date from the first order load to the last.
SELECT moment::DATE AS day, moment::DATE::VARCHAR AS dt
FROM (SELECT unnest(generate_series(min(dt)::DATE, max(dt)::DATE, INTERVAL 1 DAY)) AS moment FROM ods_order)
