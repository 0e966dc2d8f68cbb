-- uses: typed_orders
WITH changes AS (
    SELECT update_time::DATE AS update_day, (min(dt)::DATE - update_time::DATE)::INTEGER AS lag_days
    FROM typed_orders
    WHERE order_id IS NOT NULL AND update_time IS NOT NULL
    GROUP BY order_id, update_time
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY update_day ORDER BY lag_days) AS arrived,
        count(*) OVER (PARTITION BY update_day) AS made
    FROM changes
)
SELECT update_day, lag_days, count(*) AS change_cnt,
    ((20000 * arrived + made) // (2 * made) * 0.0001)::DECIMAL(8, 4) AS complete_share
FROM shares
GROUP BY update_day, lag_days, arrived, made
