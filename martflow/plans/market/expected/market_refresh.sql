SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS total FROM (
    SELECT 'silver.favorite_place', count(*), sum(total_popular_time) FROM categories
    UNION ALL SELECT 'silver.demografi', count(*), sum("Total_SES_A") FROM ses
    UNION ALL SELECT 'silver.data_services', count(*), count(*) FILTER (poi_name NOT IN (FROM tokens)) FROM retail
    UNION ALL SELECT 'gold.market_datamart', count(*), sum(total_ses_a) FROM mart
) totals (table_name, row_count, total)
