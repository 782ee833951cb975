WITH objects AS (
    SELECT file_name, line, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM archive_lines
)
SELECT member.key AS field,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS kind,
    count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM objects, json_each(doc) member
WHERE json_type(doc) = 'OBJECT'
GROUP BY 1, 2
