SELECT *, CASE WHEN status = 'failed' THEN
    'UnknownTableError: there is no transform for table ''district''; '
    || 'known tables are [''data_services'', ''demografi'', ''favorite_place'']' END AS error
FROM (
    SELECT 'favorite_place', 'loaded', count(*) FROM categories
    UNION ALL SELECT 'demografi', 'loaded', count(*) FROM ses
    UNION ALL SELECT 'data_services', 'loaded', count(*) FROM retail
    UNION ALL VALUES ('district', 'failed', NULL), ('market_datamart', 'skipped', NULL)
) outcomes (table_name, status, row_count)
