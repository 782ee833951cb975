WITH latest AS (
    SELECT * FROM sat_users
    QUALIFY row_number() OVER (PARTITION BY user_hash_key ORDER BY load_date DESC, seq DESC) = 1
)
SELECT s.seq, s.user_city,
    md5(coalesce(s.user_id::VARCHAR, 'None')) IN (SELECT user_hash_key FROM hub_users)
        AS known_user,
    md5(coalesce(s.product_id::VARCHAR, 'None')) IN (SELECT product_hash_key FROM hub_products)
        AS known_product,
    v.city AS stored_city,
    CASE WHEN v.seq IS NOT NULL THEN s.user_city IS DISTINCT FROM v.city END AS city_changed
FROM staging_orders s
LEFT JOIN latest v ON v.user_hash_key = md5(coalesce(s.user_id::VARCHAR, 'None'))
