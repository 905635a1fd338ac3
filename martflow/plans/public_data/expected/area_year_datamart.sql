SELECT area, year, persons, coalesce(hurt, 0) AS victims, coalesce(listed, 0) AS listings,
       CASE WHEN persons > 0 THEN 100000 * victims / persons END AS victims_per_100k
FROM (SELECT upper(trim(label, ' ')) AS area, year, sum(persons)::BIGINT AS persons FROM revised GROUP BY 1, 2)
FULL JOIN (
    SELECT upper(trim(National_LGA_Name_2017, ' ')) AS area, Year AS year, count(*) AS hurt
    FROM australian_accident GROUP BY 1, 2
) USING (area, year)
FULL JOIN (
    SELECT upper(trim(city, ' ')) AS area, year(seen) AS year, count(DISTINCT listing_id) AS listed
    FROM sightings GROUP BY 1, 2
) USING (area, year)
WHERE area IS NOT NULL AND year IS NOT NULL
