-- uses: ranked_states
WITH sides AS (
    SELECT *, false AS merged FROM ranked_states
    WHERE dt < (SELECT max(dt) FROM ods_order)
    QUALIFY staleness = min(staleness) OVER (PARTITION BY order_id)
    UNION ALL SELECT *, true FROM ranked_states WHERE staleness = 1
)
SELECT coalesce(create_time::DATE, dt::DATE) AS order_day,
    count(*) FILTER (NOT merged) AS order_cnt_before,
    count(*) FILTER (merged) AS order_cnt_after,
    sum(if(NOT merged AND order_status IN (2, 3, 4), order_amount, 0))::DECIMAL(18, 2) AS pay_amount_before,
    sum(if(merged AND order_status IN (2, 3, 4), order_amount, 0))::DECIMAL(18, 2) AS pay_amount_after,
    count(*) FILTER (NOT merged AND order_status = 4) AS complete_cnt_before,
    count(*) FILTER (merged AND order_status = 4) AS complete_cnt_after,
    count(*) FILTER (NOT merged AND order_status = 5) AS cancel_cnt_before,
    count(*) FILTER (merged AND order_status = 5) AS cancel_cnt_after
FROM sides
WHERE order_amount > 0 AND order_status BETWEEN 1 AND 5
GROUP BY order_day
HAVING order_cnt_before <> order_cnt_after OR pay_amount_before <> pay_amount_after
    OR complete_cnt_before <> complete_cnt_after OR cancel_cnt_before <> cancel_cnt_after
