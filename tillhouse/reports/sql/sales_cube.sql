-- uses: counted_orders, current_users, current_products
SELECT grouping(province, gender, brand)::INTEGER AS rolled_up, province, gender, brand,
    count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount, count(DISTINCT user_id) AS buyer_cnt
FROM counted_orders JOIN current_users USING (user_id) JOIN current_products USING (product_id)
GROUP BY CUBE (province, gender, brand)
HAVING count(*) > 0
