WITH shops AS (
    SELECT poi_id, radians(latitude) AS north, radians(longitude) AS east FROM current_pois
    WHERE source IS NOT NULL AND contains(tags, 'Retail') AND address NOT IN (FROM tokens)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
),
nearby AS (
    SELECT objectid, ses_a, poi_id, 2 * 6371000 * asin(sqrt(least(1,
        pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
    ))) AS metres, pow(greatest(metres, 100), -2) AS pull
    FROM village_centres a JOIN shops b ON b.north BETWEEN a.north - 0.0004 AND a.north + 0.0004
    WHERE ses_a > 0 AND metres <= 2000
),
shares AS (
    SELECT poi_id, ses_a * pull / sum(pull) OVER (PARTITION BY objectid) AS residents FROM nearby
)
SELECT poi_id, count(residents) AS villages, coalesce(sum(residents), 0) AS expected_ses_a
FROM shops LEFT JOIN shares USING (poi_id) GROUP BY ALL
