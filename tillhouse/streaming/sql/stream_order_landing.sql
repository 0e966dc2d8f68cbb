-- uses: ods_land_orders
SELECT dt, count(*) AS row_cnt, count(*) - count(order_id) AS null_id_cnt, count(DISTINCT order_id) AS order_cnt,
    sum(order_amount)::DECIMAL(18, 2) AS order_amount
FROM ods_land_orders
GROUP BY dt
