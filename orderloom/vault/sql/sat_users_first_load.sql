SELECT md5(coalesce(user_id::VARCHAR, 'None')) AS user_hash_key, user_name AS name,
    user_city AS city, load_date, seq
FROM staging_orders
WHERE md5(coalesce(user_id::VARCHAR, 'None')) NOT IN (SELECT user_hash_key FROM sat_users)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1
