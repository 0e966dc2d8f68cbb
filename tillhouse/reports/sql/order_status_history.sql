-- uses: status_steps
SELECT order_id, (row_number() OVER in_turn)::INTEGER AS period_no, order_status, update_time AS valid_from,
    lead(update_time) OVER in_turn AS valid_to, (valid_to IS NULL)::TINYINT AS is_current
FROM status_steps
WHERE from_status IS DISTINCT FROM order_status
WINDOW in_turn AS (PARTITION BY order_id ORDER BY update_time, order_status)
