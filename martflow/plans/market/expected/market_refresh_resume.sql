SELECT table_name, unnest(steps) AS step, attempt, row_count FROM (
    SELECT 'favorite_place', ['extract'], 1, count(*) FROM busy
    UNION ALL SELECT 'favorite_place', ['transform', 'load'], 1, count(*) FROM categories
    UNION ALL SELECT 'demografi', ['extract'], 1, count(*) FROM demografi
    UNION ALL SELECT 'demografi', ['transform', 'load'], 1, count(*) FROM ses
    UNION ALL SELECT 'data_services', ['extract'], 1, count(source) FROM data_services WHERE contains(tags, 'Retail')
    UNION ALL SELECT 'data_services', ['transform', 'load'], 2, count(*) FROM retail
    UNION ALL SELECT 'market_datamart', ['load'], 2, count(*) FROM mart
) done (table_name, steps, attempt, row_count)
