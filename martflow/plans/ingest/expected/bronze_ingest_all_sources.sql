SELECT table_name, row_count,
       array_to_string([name FOR name IN names IF name <> 'geometry'], ',') || ',extracted_at' AS column_names
FROM (
    SELECT 'data_services', (SELECT count(*) FROM data_services), list(column_name)
    FROM (DESCRIBE data_services)
    UNION ALL
    SELECT 'demografi', (SELECT count(*) FROM demografi), list(column_name)
    FROM (DESCRIBE demografi)
    UNION ALL
    SELECT 'favorite_place', (SELECT count(*) FROM favorite_place), list(column_name)
    FROM (DESCRIBE favorite_place)
    UNION ALL
    SELECT 'district', (SELECT count(*) FROM district), list(column_name)
    FROM (DESCRIBE district)
    UNION ALL
    SELECT 'australian_accident', (SELECT count(*) FROM australian_accident), list(column_name)
    FROM (DESCRIBE australian_accident)
    UNION ALL
    SELECT 'australian_property', (SELECT count(*) FROM australian_property), list(column_name)
    FROM (DESCRIBE australian_property)
    UNION ALL
    SELECT 'australian_population', (SELECT count(*) FROM australian_population), list(column_name)
    FROM (DESCRIBE australian_population)
) shapes (table_name, row_count, names)
