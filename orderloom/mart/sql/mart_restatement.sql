WITH latest AS (
    SELECT * FROM sat_users
    QUALIFY row_number() OVER (PARTITION BY user_hash_key ORDER BY load_date DESC, seq DESC) = 1
)
SELECT order_ref, user_id, created_at, user_name AS old_name, user_city AS old_city,
    name AS new_name, city AS new_city
FROM mart_orders JOIN latest ON user_hash_key = md5(coalesce(user_id::VARCHAR, 'None'))
WHERE user_name IS DISTINCT FROM name OR user_city IS DISTINCT FROM city
