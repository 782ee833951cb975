SELECT md5(coalesce(user_id::VARCHAR, 'None')) AS user_hash_key, user_id, load_date,
    'WEB' AS record_source
FROM staging_orders
WHERE md5(coalesce(user_id::VARCHAR, 'None')) NOT IN (SELECT user_hash_key FROM hub_users)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1
