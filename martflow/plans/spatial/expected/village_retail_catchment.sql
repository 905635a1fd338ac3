WITH shops AS (
    SELECT poi_id, radians(latitude) AS north, radians(longitude) AS east FROM retail
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
),
nearby AS (
    SELECT objectid, poi_id, 2 * 6371000 * asin(sqrt(least(1,
        pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
    ))) AS metres
    FROM village_centres a JOIN shops b ON b.north BETWEEN a.north - 0.0004 AND a.north + 0.0004
    WHERE metres <= 2000
)
SELECT objectid, ses_a, count(DISTINCT poi_id) AS outlets, min(metres) AS nearest_m
FROM village_centres LEFT JOIN nearby USING (objectid) GROUP BY 1, 2
