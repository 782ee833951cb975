WITH objects AS (
    SELECT file_name, line, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM archive_lines
)
SELECT
    CASE
        WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.user_id' AS BIGINT)
    END AS user_id,
    doc ->> '$.user_name' AS user_name,
    doc ->> '$.user_city' AS user_city,
    CASE
        WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(doc ->> '$.price', '-?[0-9]+(\.[0-9]+)?')
        THEN try_cast(doc ->> '$.price' AS DECIMAL(12, 2))
    END AS price,
    doc ->> '$.product_name' AS product_name
FROM objects
WHERE json_type(doc) = 'OBJECT'
