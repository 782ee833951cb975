SELECT seq, md5(coalesce(user_id::VARCHAR, 'None')) AS user_hash_key, user_name AS name,
    user_city AS city, load_date
FROM staging_orders
WHERE seq NOT IN (SELECT seq FROM sat_users)
