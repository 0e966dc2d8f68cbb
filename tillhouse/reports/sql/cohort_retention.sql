-- uses: counted_orders
WITH members AS (
    SELECT user_id, date_trunc('week', min(order_day))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM counted_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), weeks AS (
    SELECT cohort_week, ((order_day - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
        count(DISTINCT user_id) AS active_user_cnt, sum(if(is_paid, order_amount, 0)) AS paid
    FROM counted_orders JOIN members USING (user_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (paid),
    ((20000 * active_user_cnt + cohort_size) // (2 * cohort_size) * 0.0001)::DECIMAL(8, 4) AS retention_rate,
    (sum(paid) OVER (PARTITION BY cohort_week ORDER BY week_no))::DECIMAL(18, 2) AS cumulative_pay_amount
FROM weeks
