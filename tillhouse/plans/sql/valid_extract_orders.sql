-- The extracts' valid order rows, with the day each was placed.
-- uses: ods_land_orders
SELECT *, order_status IN (2, 3, 4) AS is_paid,
    CASE WHEN regexp_full_match(create_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND create_time NOT LIKE '0000%'
        THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S')::DATE::VARCHAR
    END AS placed_on
FROM ods_land_orders
WHERE order_id IS NOT NULL AND order_amount > 0 AND order_status BETWEEN 1 AND 5
