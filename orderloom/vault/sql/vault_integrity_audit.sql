SELECT 'link_without_user' AS finding, order_hash_key AS hash_key
FROM link_orders ANTI JOIN hub_users USING (user_hash_key)
UNION ALL
SELECT 'link_without_product', order_hash_key
FROM link_orders ANTI JOIN hub_products USING (product_hash_key)
UNION ALL
SELECT 'link_without_details', order_hash_key
FROM link_orders ANTI JOIN sat_order_details USING (order_hash_key)
UNION ALL
SELECT 'details_without_link', order_hash_key
FROM sat_order_details ANTI JOIN link_orders USING (order_hash_key)
UNION ALL
SELECT 'user_without_version', user_hash_key
FROM hub_users ANTI JOIN sat_users USING (user_hash_key)
UNION ALL
SELECT DISTINCT 'version_without_user', user_hash_key
FROM sat_users ANTI JOIN hub_users USING (user_hash_key)
UNION ALL
SELECT 'user_key_mismatch', user_hash_key
FROM hub_users WHERE user_hash_key <> md5(coalesce(user_id::VARCHAR, 'None'))
UNION ALL
SELECT 'product_key_mismatch', product_hash_key
FROM hub_products WHERE product_hash_key <> md5(coalesce(product_id::VARCHAR, 'None'))
