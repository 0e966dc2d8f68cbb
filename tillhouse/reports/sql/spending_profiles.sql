-- Each paying user's recency, frequency and money spent.
-- uses: counted_orders
SELECT user_id, ((SELECT max(dt)::DATE FROM ods_order) - max(order_day))::INTEGER AS recency_days,
    count(*) AS pay_cnt, sum(order_amount)::DECIMAL(18, 2) AS pay_amount
FROM counted_orders
WHERE is_paid AND user_id IS NOT NULL
GROUP BY user_id
