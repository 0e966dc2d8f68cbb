-- uses: timely_rows
WITH placements AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, create_time) AS slide,
        first(order_amount ORDER BY dt, order_amount DESC) AS amount
    FROM timely_rows
    GROUP BY order_id, create_time
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS order_cnt,
    sum(amount)::DECIMAL(18, 2) AS order_amount
FROM (SELECT slide - to_minutes(unnest([0, 15, 30, 45])) AS window_start, amount FROM placements)
GROUP BY window_start
