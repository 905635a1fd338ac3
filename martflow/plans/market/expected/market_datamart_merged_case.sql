SELECT kecamatan, coalesce(residents, 0)::BIGINT AS total_ses_a, coalesce(named, 0) AS total_poi
FROM (SELECT upper(lls2020_kec) AS kecamatan, sum(first_sen19_pop_a) AS residents FROM placed GROUP BY 1)
FULL JOIN (
    SELECT CASE WHEN district NOT IN (FROM tokens) THEN upper(district) END AS kecamatan,
           count(*) FILTER (poi_name NOT IN (FROM tokens)) AS named
    FROM retail GROUP BY 1
) USING (kecamatan)
