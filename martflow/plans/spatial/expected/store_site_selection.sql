WITH RECURSIVE sites AS (FROM village_centres WHERE ses_a > 0),
covers AS MATERIALIZED (
    SELECT a.objectid AS site, b.objectid AS village, b.ses_a
    FROM sites a JOIN sites b ON b.north BETWEEN a.north - 0.0005 AND a.north + 0.0005
    WHERE pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
          <= pow(sin(3000 / 6371000 / 2), 2)
),
picks (pick, objectid, new_ses_a, covered) AS (
    SELECT 0, NULL::BIGINT, 0::BIGINT, []::BIGINT[]
    UNION ALL (
        SELECT any_value(pick) + 1, site, sum(ses_a)::BIGINT AS gain, any_value(covered) || list(village)
        FROM picks, covers WHERE pick < 20 AND NOT list_contains(covered, village)
        GROUP BY site ORDER BY gain DESC, site LIMIT 1
    )
)
SELECT pick, objectid, new_ses_a, (sum(new_ses_a) OVER (ORDER BY pick))::BIGINT AS covered_ses_a
FROM picks WHERE pick > 0
