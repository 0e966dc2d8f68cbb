-- uses: counted_orders
WITH contents AS (
    SELECT user_id, order_day, product_id, count(*) OVER (PARTITION BY product_id) AS basket_cnt
    FROM counted_orders
    WHERE is_paid AND user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, order_day, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_cnt, a.basket_cnt AS a_cnt,
    b.basket_cnt AS b_cnt,
    count(*)::DOUBLE * (SELECT count(DISTINCT (user_id, order_day)) FROM contents) / (a.basket_cnt * b.basket_cnt)
        AS lift
FROM contents a JOIN contents b USING (user_id, order_day)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.basket_cnt, b.basket_cnt
HAVING count(*) >= 2
