SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(brand, '') AS brand) FROM ods_product
