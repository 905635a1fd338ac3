SELECT kecamatan, coalesce(residents, 0)::BIGINT AS total_ses_a, coalesce(named, 0) AS total_poi,
       coalesce(footfall, 0)::BIGINT AS total_popularity
FROM (SELECT upper(trim(lls2020_kec, ' ')) AS kecamatan, sum(first_sen19_pop_a) AS residents FROM placed GROUP BY 1)
FULL JOIN (
    SELECT upper(trim(district, ' ')) AS kecamatan, count(*) AS named
    FROM retail WHERE district NOT IN (FROM tokens) AND poi_name NOT IN (FROM tokens) GROUP BY 1
) USING (kecamatan)
FULL JOIN (
    SELECT upper(trim(neighborhood, ' ')) AS kecamatan, sum(total_popular_time) AS footfall
    FROM busy WHERE neighborhood NOT IN (FROM tokens) GROUP BY 1
) USING (kecamatan)
