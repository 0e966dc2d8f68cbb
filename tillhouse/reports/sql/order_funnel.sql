-- uses: counted_orders
SELECT order_day, count(*) AS placed_cnt, count(*) FILTER (is_paid) AS paid_cnt,
    count(*) FILTER (order_status IN (3, 4)) AS shipped_cnt, count(*) FILTER (order_status = 4) AS completed_cnt,
    count(*) FILTER (order_status = 5) AS cancelled_cnt,
    ((20000 * paid_cnt + placed_cnt) // (2 * placed_cnt) * 0.0001)::DECIMAL(8, 4) AS pay_rate,
    ((20000 * shipped_cnt + paid_cnt) // nullif(2 * paid_cnt, 0) * 0.0001)::DECIMAL(8, 4) AS ship_rate,
    ((20000 * completed_cnt + shipped_cnt) // nullif(2 * shipped_cnt, 0) * 0.0001)::DECIMAL(8, 4) AS complete_rate
FROM counted_orders
GROUP BY order_day
