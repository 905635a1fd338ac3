WITH cells AS (
    SELECT 'favorite_place' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM favorite_place)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'australian_property', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM australian_property)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
trimmed AS (
    SELECT table_name, column_name, 1 AS record, CASE WHEN cell NOT IN (FROM tokens) THEN trim(cell, ' ') END AS cell
    FROM cells
),
headers (table_name, column_name) AS (
    SELECT 'favorite_place', column_name FROM (DESCRIBE favorite_place)
    UNION ALL SELECT 'australian_property', column_name FROM (DESCRIBE australian_property)
)
SELECT table_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'float'
            WHEN count(cell) = count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+'))
            THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'float'
            ELSE 'text' END AS inferred_type,
       count(record) AS row_count, count(record) - count(cell) AS missing_count
FROM headers LEFT JOIN trimmed USING (table_name, column_name) GROUP BY 1, 2
