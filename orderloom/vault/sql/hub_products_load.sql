SELECT md5(coalesce(product_id::VARCHAR, 'None')) AS product_hash_key, product_id, load_date,
    'WEB' AS record_source
FROM staging_orders
WHERE md5(coalesce(product_id::VARCHAR, 'None')) NOT IN (SELECT product_hash_key FROM hub_products)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1
