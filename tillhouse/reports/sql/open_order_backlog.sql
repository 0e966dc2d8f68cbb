-- uses: ranked_states, load_calendar
WITH known AS (
    SELECT day, order_id, min(staleness) AS staleness FROM load_calendar c JOIN ranked_states s ON s.dt <= c.dt
    GROUP BY ALL
), states AS (
    FROM known JOIN ranked_states USING (order_id, staleness) WHERE order_amount > 0
)
SELECT day AS snapshot_day, order_status, count(order_id) AS order_cnt,
    coalesce(sum(order_amount), 0)::DECIMAL(18, 2) AS order_amount, min(create_time) AS oldest_create_time
FROM (SELECT day, unnest([1, 2, 3])::TINYINT AS order_status
    FROM load_calendar) LEFT JOIN states USING (day, order_status)
GROUP BY day, order_status
