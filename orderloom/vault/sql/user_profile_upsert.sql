WITH candidates AS (
    SELECT user_hash_key, name, city, load_date, seq, true AS is_stored FROM sat_users
    UNION ALL
    SELECT md5(coalesce(user_id::VARCHAR, 'None')), user_name, user_city, load_date, seq, false
    FROM staging_orders
)
SELECT user_hash_key, name, city, load_date, seq,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY user_hash_key) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_hash_key ORDER BY load_date DESC, seq DESC, is_stored DESC
) = 1
