-- uses: product_states
FROM product_states QUALIFY dt = max(dt) OVER (PARTITION BY product_id)
