-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM product_pairs
    WHERE pair_cnt >= 3 AND pair_cnt >= 0.02 * a_cnt AND pair_cnt >= 0.02 * b_cnt
), reachable AS (
    SELECT product_id AS origin, product_id FROM links GROUP BY product_id HAVING product_id < min(neighbour)
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (product_id) WHERE neighbour > origin
), members AS (
    SELECT product_id, min(origin) AS group_id FROM reachable GROUP BY product_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM links WHERE links.product_id = members.product_id) AS link_cnt
FROM members
