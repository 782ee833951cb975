SELECT batch_id, user_id, user_name, user_city, price::VARCHAR AS price,
    'Product_' || product_id AS product_name
FROM staging_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq) = 1
