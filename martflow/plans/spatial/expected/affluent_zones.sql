WITH RECURSIVE corners AS (
    SELECT objectid, x, y FROM village_vertices JOIN demografi USING (objectid)
    WHERE first_d19_jumlah_pen > 0 AND 10 * first_sen19_pop_a >= first_d19_jumlah_pen
),
links AS MATERIALIZED (
    SELECT DISTINCT a.objectid AS one, b.objectid AS other FROM corners a JOIN corners b USING (x, y)
),
reached (objectid, member) AS (
    SELECT objectid, objectid FROM corners
    UNION
    SELECT objectid, other FROM reached JOIN links ON one = member
)
SELECT zone_id, count(*) AS villages, sum(first_d19_jumlah_pen)::BIGINT AS population,
       sum(first_sen19_pop_a)::BIGINT AS total_ses_a
FROM (SELECT objectid, min(member) AS zone_id FROM reached GROUP BY 1) JOIN demografi USING (objectid)
GROUP BY 1
