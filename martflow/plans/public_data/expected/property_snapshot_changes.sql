WITH snapshots AS (
    SELECT seen::DATE AS day, listing_id, list_sort(list(DISTINCT coalesce('=' || price, 'none'))) AS prices
    FROM sightings WHERE seen IS NOT NULL GROUP BY 1, 2
),
days AS (
    SELECT day AS run_date, lag(day) OVER (ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT day FROM snapshots) QUALIFY previous_date IS NOT NULL
)
SELECT run_date, previous_date, count(*) FILTER (earlier IS NULL) AS added, count(*) FILTER (later IS NULL) AS removed,
       count(*) FILTER (earlier <> later) AS repriced, count(*) FILTER (earlier = later) AS unchanged
FROM (SELECT days.*, listing_id, prices AS later FROM days JOIN snapshots ON day = run_date)
FULL JOIN (SELECT days.*, listing_id, prices AS earlier FROM days JOIN snapshots ON day = previous_date)
    USING (run_date, previous_date, listing_id)
GROUP BY 1, 2
