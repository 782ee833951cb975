WITH objects AS (
    SELECT file_name, line, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM archive_lines
), classified AS (
    SELECT file_name,
        regexp_full_match(line, '[ \t\r\n]*') AS is_blank,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_good,
        CASE
            WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(doc ->> '$.price', '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(doc ->> '$.price' AS DECIMAL(12, 2))
        END AS price
    FROM objects
)
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_good) AS good_lines,
    count(*) FILTER (NOT is_blank AND NOT is_good) AS bad_lines,
    count(*) FILTER (is_good AND price IS NULL) AS unpriced_lines
FROM classified
GROUP BY file_name
