WITH objects AS (
    SELECT file_name, line, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM archive_lines
), records AS (
    SELECT
        doc ->> '$.user_city' AS user_city,
        CASE
            WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(doc ->> '$.price', '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(doc ->> '$.price' AS DECIMAL(12, 2))
        END AS price
    FROM objects
    WHERE json_type(doc) = 'OBJECT'
), archive AS (
    SELECT user_city, count(*) AS n, sum(price)::DOUBLE / nullif(count(price), 0) AS average
    FROM records GROUP BY user_city
), mart AS (
    SELECT user_city, count(*) AS n, sum(price)::DOUBLE / nullif(count(price), 0) AS average
    FROM mart_orders GROUP BY user_city
)
SELECT coalesce(a.user_city, m.user_city) AS user_city, coalesce(a.n, 0) AS archive_count,
    coalesce(m.n, 0) AS mart_count, a.average AS archive_average, m.average AS mart_average,
    a.average / nullif(m.average, 0) AS ratio
FROM archive a FULL JOIN mart m ON a.user_city IS NOT DISTINCT FROM m.user_city
