WITH RECURSIVE points AS (
    SELECT DISTINCT poi_id, upper(trim(poi_name, ' ')) AS name, radians(latitude) AS north, radians(longitude) AS east
    FROM data_services
    WHERE poi_name NOT IN (FROM tokens)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
),
links AS MATERIALIZED (
    SELECT DISTINCT a.poi_id AS one, b.poi_id AS other
    FROM points a JOIN points b USING (name)
    WHERE pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
          <= pow(sin(50 / 6371000 / 2), 2)
),
reached (poi_id, member) AS (
    SELECT poi_id, poi_id FROM data_services
    UNION
    SELECT poi_id, other FROM reached JOIN links ON one = member
)
SELECT poi_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
