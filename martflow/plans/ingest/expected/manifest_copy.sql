SELECT table_name, row_count AS source_rows, row_count AS loaded_rows, len(names)::INT AS loaded_columns
FROM (
    SELECT 'orders', (SELECT count(*) FROM orders), list(column_name)
    FROM (DESCRIBE orders)
    UNION ALL
    SELECT 'lineitem', (SELECT count(*) FROM lineitem), list(column_name)
    FROM (DESCRIBE lineitem)
    UNION ALL
    SELECT 'customer', (SELECT count(*) FROM customer), list(column_name)
    FROM (DESCRIBE customer)
    UNION ALL
    SELECT 'part', (SELECT count(*) FROM part), list(column_name)
    FROM (DESCRIBE part)
) shapes (table_name, row_count, names)
