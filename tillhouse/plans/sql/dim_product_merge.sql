-- uses: product_states, current_products
WITH loads AS (
    SELECT min(dt) AS oldest, max(dt) AS newest FROM ods_product
), held AS (
    SELECT * EXCLUDE (dt) FROM product_states WHERE dt = (SELECT oldest FROM loads)
), changed AS (
    SELECT * EXCLUDE (dt) FROM current_products EXCEPT FROM held
), versions AS (
    SELECT *, (SELECT oldest FROM loads) AS start_date FROM held
    UNION ALL SELECT *, (SELECT newest FROM loads) FROM changed
)
SELECT row_number() OVER (ORDER BY start_date, product_id) AS product_sk, *,
    lead(start_date, 1, '9999-12-31') OVER by_date AS end_date,
    (lead(start_date) OVER by_date IS NULL)::TINYINT AS is_current
FROM versions
WINDOW by_date AS (PARTITION BY product_id ORDER BY start_date)
