-- Facts with the keys and attributes of the versions valid on their load date.
-- uses: accepted_rows, dim_user_history, dim_product_history
SELECT f.*, user_sk, gender, city, province, product_sk, brand, price, category_id
FROM accepted_rows f
JOIN dim_user_history u ON u.user_id = f.user_id AND u.start_date <= f.dt AND f.dt < u.end_date
JOIN dim_product_history p ON p.product_id = f.product_id AND p.start_date <= f.dt AND f.dt < p.end_date
