SELECT province, row_number() OVER (PARTITION BY province ORDER BY potential DESC, regency, district)::INT AS position,
       regency, district, total_ses_a, total_poi, potential
FROM (SELECT *, total_ses_a / (total_poi + 1) AS potential FROM district_totals WHERE total_ses_a > 0)
QUALIFY position <= 5
