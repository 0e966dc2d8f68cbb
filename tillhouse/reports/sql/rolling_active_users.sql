-- uses: counted_orders, load_calendar
SELECT day AS order_day,
    count(DISTINCT user_id) FILTER (o.order_day = day) AS dau,
    count(DISTINCT user_id) FILTER (o.order_day > day - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    ((20000 * dau + mau) // nullif(2 * mau, 0) * 0.0001)::DECIMAL(8, 4) AS stickiness
FROM load_calendar LEFT JOIN counted_orders o ON o.order_day BETWEEN day - 29 AND day
GROUP BY day
