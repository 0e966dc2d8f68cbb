-- The orders that reports count.
-- uses: ranked_states
SELECT *, create_time::DATE AS order_day, order_status IN (2, 3, 4) AS is_paid
FROM ranked_states
WHERE staleness = 1 AND order_amount > 0 AND order_status BETWEEN 1 AND 5 AND create_time IS NOT NULL
