WITH cells (table_name, column_name, cell) AS (
    SELECT 'data_services', * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} FROM data_services)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'demografi', * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} FROM demografi)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'favorite_place', * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} FROM favorite_place)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'district', * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} FROM district)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'australian_accident', * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} FROM australian_accident)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'australian_property', * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} FROM australian_property)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'australian_population', * FROM (
        UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} FROM australian_population)
        ON COLUMNS(*)
    )
),
all_columns (table_name, column_name) AS (
    SELECT 'data_services', column_name FROM (DESCRIBE data_services)
    UNION ALL SELECT 'demografi', column_name FROM (DESCRIBE demografi)
    UNION ALL SELECT 'favorite_place', column_name FROM (DESCRIBE favorite_place)
    UNION ALL SELECT 'district', column_name FROM (DESCRIBE district)
    UNION ALL SELECT 'australian_accident', column_name FROM (DESCRIBE australian_accident)
    UNION ALL SELECT 'australian_property', column_name FROM (DESCRIBE australian_property)
    UNION ALL SELECT 'australian_population', column_name FROM (DESCRIBE australian_population)
)
SELECT table_name, column_name, count(cell.kind) AS row_count, count(cell.kind) - count(cell.text) AS null_count,
       count(*) FILTER (cell.kind = 'VARCHAR' AND cell.text IN (FROM tokens)) AS token_count,
       count(DISTINCT if(cell.kind = 'DOUBLE' AND cell.text = '-0.0', '0.0', cell.text)) AS distinct_count,
       max(strlen(cell.text)) FILTER (cell.kind = 'VARCHAR') AS max_bytes
FROM all_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY 1, 2
