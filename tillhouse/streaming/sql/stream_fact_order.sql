-- uses: fact_order_as_of
SELECT * EXCLUDE (order_sk) FROM fact_order_as_of
