SELECT CASE grouping(province, regency, district)
            WHEN 0 THEN 'district' WHEN 1 THEN 'regency' WHEN 3 THEN 'province' ELSE 'all' END AS level,
       province, regency, district,
       coalesce(sum(total_ses_a), 0)::BIGINT AS total_ses_a, coalesce(sum(total_poi), 0)::BIGINT AS total_poi,
       sum(total_ses_a) / nullif(sum(total_poi), 0) AS ses_a_per_poi
FROM district_totals GROUP BY ROLLUP (province, regency, district)
