FROM (
    SELECT 'australian_accident', count(*), count(*), 14 FROM australian_accident
    UNION ALL SELECT 'australian_property', count(*), count(*), 13 FROM australian_property
    UNION ALL SELECT 'australian_population', count(*), greatest(count(*) - 6, 0), 14 FROM australian_population
    UNION ALL SELECT 'district', count(*), count(*), 6 FROM district
) loads (table_name, source_rows, loaded_rows, loaded_columns)
