SELECT 'silver.district' AS table_name, count(*) AS row_count, 'district_id,name,regency,province' AS column_names
FROM district
