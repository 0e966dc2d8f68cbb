-- uses: typed_orders, ranked_states
SELECT * EXCLUDE (dt), s.dt AS load_dt, coalesce(create_time::DATE::VARCHAR, s.dt) AS dt
FROM (
    SELECT * EXCLUDE (staleness) FROM ranked_states WHERE staleness = 1
    UNION ALL SELECT * FROM typed_orders WHERE order_id IS NULL
) s
