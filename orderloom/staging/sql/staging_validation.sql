SELECT seq, batch_id, concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'no_order_id' END,
    CASE WHEN user_id IS NULL THEN 'no_user_id' END,
    CASE WHEN product_id IS NULL THEN 'no_product_id' END,
    CASE WHEN price IS NULL THEN 'no_price' END,
    CASE WHEN price <= 0 THEN 'bad_price' END,
    CASE WHEN user_city IS NULL OR trim(user_city, ' ') = '' THEN 'no_city' END
) AS reasons
FROM staging_orders
WHERE reasons <> ''
