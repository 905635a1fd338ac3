SELECT district_id, name AS boundary_name, coalesce(sum(ses_a), 0)::BIGINT AS total_ses_a, count(poi_id) AS total_poi
FROM (
    SELECT latitude, longitude, first_sen19_pop_a AS ses_a
    FROM (
        SELECT * EXCLUDE (objectid, lls2020_prov, lls2020_kabkot, lls2020_kec, lls2020_desa),
               upper(trim(COLUMNS('^lls2020_'), ' ')), min(objectid) AS objectid
        FROM demografi GROUP BY ALL
    ) LEFT JOIN village_centres USING (objectid)
    UNION ALL BY NAME
    SELECT latitude, longitude, poi_id FROM current_pois
    WHERE source IS NOT NULL AND contains(tags, 'Retail')
      AND address NOT IN (FROM tokens) AND poi_name NOT IN (FROM tokens)
)
LEFT JOIN located USING (latitude, longitude) FULL JOIN district USING (district_id)
GROUP BY 1, 2
