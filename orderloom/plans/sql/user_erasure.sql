WITH listed AS (
    SELECT DISTINCT user_id FROM history_requests
), keys AS (
    SELECT user_id, md5(user_id::VARCHAR) AS user_hash_key FROM listed
    UNION SELECT user_id, user_hash_key FROM hub_users SEMI JOIN listed USING (user_id)
), objects AS (
    SELECT CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM archive_lines
), changed AS (
    SELECT user_id, 'staged' AS store FROM staging_orders
    WHERE coalesce(user_name, user_city) IS NOT NULL
    UNION ALL
    SELECT user_id, 'version' FROM sat_users JOIN keys USING (user_hash_key)
    WHERE coalesce(name, city) IS NOT NULL
    UNION ALL
    SELECT user_id, 'mart' FROM mart_orders WHERE coalesce(user_name, user_city) IS NOT NULL
    UNION ALL
    SELECT try_cast(doc ->> '$.user_id' AS BIGINT), 'archive' FROM objects
    WHERE json_type(doc) = 'OBJECT'
        AND json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
        AND coalesce(doc ->> '$.user_name', doc ->> '$.user_city') IS NOT NULL
)
SELECT user_id,
    count(*) FILTER (WHERE store = 'staged') AS staged_rows,
    count(*) FILTER (WHERE store = 'version') AS version_rows,
    count(*) FILTER (WHERE store = 'mart') AS mart_rows,
    count(*) FILTER (WHERE store = 'archive') AS archive_rows
FROM listed LEFT JOIN changed USING (user_id)
GROUP BY user_id
