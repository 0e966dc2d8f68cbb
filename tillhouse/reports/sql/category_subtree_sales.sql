-- uses: category_walks, counted_orders, current_products
SELECT visited[1] AS category_id, count(DISTINCT w.category_id) AS category_cnt,
    coalesce(sum(order_amount) FILTER (len(visited) = 1), 0)::DECIMAL(18, 2) AS own_pay_amount,
    count(order_id) AS subtree_pay_cnt, coalesce(sum(order_amount), 0)::DECIMAL(18, 2) AS subtree_pay_amount
FROM category_walks w
LEFT JOIN current_products p ON p.category_id = w.category_id
LEFT JOIN counted_orders o ON o.product_id = p.product_id AND is_paid
WHERE w.dt = (SELECT max(dt) FROM ods_category)
GROUP BY visited[1]
