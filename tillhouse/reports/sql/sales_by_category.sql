-- uses: counted_orders, current_products, current_categories
SELECT strftime(order_day, '%Y-%m') AS order_month, p.category_id,
    coalesce(c.category_name, '未知') AS category_name, coalesce(parent.category_name, '无') AS parent_name,
    count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount, count(DISTINCT user_id) AS buyer_cnt
FROM counted_orders
JOIN current_products p USING (product_id)
LEFT JOIN current_categories c ON c.category_id = p.category_id
LEFT JOIN current_categories parent ON parent.category_id = c.parent_id
GROUP BY ALL
