-- uses: counted_orders
WITH purchases AS (
    SELECT (row_number() OVER in_turn)::INTEGER AS purchase_no, lead(order_day) OVER in_turn - order_day AS gap
    FROM (SELECT DISTINCT user_id, order_day FROM counted_orders WHERE is_paid AND user_id IS NOT NULL)
    WINDOW in_turn AS (PARTITION BY user_id ORDER BY order_day)
)
SELECT purchase_no, count(*) AS user_cnt, count(gap) AS repeat_user_cnt,
    ((20000 * repeat_user_cnt + user_cnt) // (2 * user_cnt) * 0.0001)::DECIMAL(8, 4) AS repeat_rate,
    avg(gap) AS avg_gap_days, median(gap)::DOUBLE AS median_gap_days
FROM purchases
GROUP BY purchase_no
