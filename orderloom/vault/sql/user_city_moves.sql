WITH steps AS (
    SELECT user_hash_key, city AS to_city,
        lag(city) OVER (PARTITION BY user_hash_key ORDER BY load_date, seq) AS from_city
    FROM sat_users
    WHERE city IS NOT NULL
)
SELECT from_city, to_city, count(*) AS move_count, count(DISTINCT user_hash_key) AS user_count
FROM steps
WHERE from_city <> to_city
GROUP BY from_city, to_city
