SELECT seq, order_id, user_id, user_name, user_city, product_id, product_name, product_category,
    price, status, load_date, batch_id
FROM staging_orders
