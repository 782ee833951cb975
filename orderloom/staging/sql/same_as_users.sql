WITH RECURSIVE aliases AS (
    SELECT DISTINCT user_id, user_name, user_city FROM staging_orders
    WHERE user_id IS NOT NULL AND trim(user_name, ' ') <> '' AND trim(user_city, ' ') <> ''
), ties AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM aliases a JOIN aliases b USING (user_name, user_city)
), reached (user_id, other) AS (
    SELECT user_id, user_id FROM staging_orders WHERE user_id IS NOT NULL
    UNION
    SELECT r.user_id, t.other FROM reached r JOIN ties t ON t.user_id = r.other
)
SELECT user_id, min(other) AS master_user_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY user_id
