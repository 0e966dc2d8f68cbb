-- uses: status_steps
SELECT from_status, order_status AS to_status, count(*) AS transition_cnt, count(DISTINCT order_id) AS order_cnt,
    avg(date_diff('second', from_time, update_time)) AS avg_seconds,
    max(date_diff('second', from_time, update_time)) AS max_seconds, order_status < from_status AS is_backward
FROM status_steps
WHERE from_status <> order_status
GROUP BY from_status, order_status
