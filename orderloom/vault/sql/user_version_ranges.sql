WITH marked AS (
    SELECT *,
        row_number() OVER w = 1
            OR name IS DISTINCT FROM lag(name) OVER w
            OR city IS DISTINCT FROM lag(city) OVER w AS opens
    FROM sat_users
    WINDOW w AS (PARTITION BY user_hash_key ORDER BY load_date, seq)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY user_hash_key ORDER BY load_date, seq)
            AS range_no
    FROM marked
)
SELECT user_hash_key, range_no, name, city, min(load_date) AS valid_from,
    lead(min(load_date)) OVER (PARTITION BY user_hash_key ORDER BY range_no) AS valid_to,
    count(*) AS version_count
FROM numbered
GROUP BY user_hash_key, range_no, name, city
