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
)
SELECT user_city, sum(price)::DOUBLE / nullif(count(price), 0) AS average_check
FROM records
GROUP BY user_city
