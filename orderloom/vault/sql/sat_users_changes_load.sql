WITH versions AS (
    SELECT seq, md5(coalesce(user_id::VARCHAR, 'None')) AS user_hash_key, user_name AS name,
        user_city AS city, load_date, true AS is_new
    FROM staging_orders
    WHERE seq NOT IN (SELECT seq FROM sat_users)
    UNION ALL
    SELECT seq, user_hash_key, name, city, load_date, false FROM sat_users
)
SELECT seq, user_hash_key, name, city, load_date
FROM versions
WINDOW w AS (PARTITION BY user_hash_key ORDER BY load_date, seq)
QUALIFY is_new AND (
    row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w
)
