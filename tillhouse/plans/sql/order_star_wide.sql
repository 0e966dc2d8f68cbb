-- uses: versioned_facts, current_categories
SELECT f.dt, order_id, order_amount, order_status, user_id, gender, city, province, product_id, brand, price,
    f.category_id,
    coalesce(c.category_name, '未知') AS category_name, coalesce(parent.category_name, '无') AS parent_name
FROM versioned_facts f
LEFT JOIN current_categories c ON c.category_id = f.category_id
LEFT JOIN current_categories parent ON parent.category_id = c.parent_id
