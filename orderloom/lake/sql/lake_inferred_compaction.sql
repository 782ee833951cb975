WITH parsed AS (
    SELECT CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM archive_lines
), objects AS (
    FROM parsed WHERE json_type(doc) = 'OBJECT'
), members AS (
    SELECT member.key AS field, member.value ->> '$' AS text,
        CASE
            WHEN member.type = 'NULL' THEN NULL
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN member.type IN ('UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS kind
    FROM objects, json_each(doc) member
)
SELECT field,
    CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('integer', 'number')) THEN 'number'
        ELSE 'string'
    END AS column_type,
    count(kind) AS filled_rows,
    (SELECT count(*) FROM objects) - count(kind) AS null_rows,
    sum(try_cast(text AS DOUBLE)) FILTER (
        regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?')
    ) AS number_sum
FROM members
GROUP BY field
