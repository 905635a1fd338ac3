SELECT 'source' AS origin, * FROM district
UNION ALL BY NAME
SELECT 'warehouse' AS origin, * EXCLUDE (geometry), TIMESTAMPTZ '2024-12-14 00:00:00+00' AS extracted_at FROM district
