-- uses: versioned_facts
SELECT dt, product_id, product_sk, count(*) AS order_cnt, sum(order_amount)::DECIMAL(18, 2) AS order_amount,
    count(*) FILTER (is_paid) AS pay_cnt, sum(if(is_paid, order_amount, 0))::DECIMAL(18, 2) AS pay_amount,
    count(DISTINCT user_id) AS buyer_cnt, count(*) FILTER (order_status = 5) AS cancel_cnt
FROM versioned_facts
GROUP BY dt, product_id, product_sk
