SELECT *, victims / sum(victims) OVER (PARTITION BY state, year) AS victim_share
FROM (
    SELECT upper(trim(State, ' ')) AS state, Year AS year,
           coalesce(try_cast(regexp_replace(Speed_Limit, '\D', '', 'g') AS BIGINT), 0) AS speed_limit,
           count(*) AS victims, count(DISTINCT Crash_ID) AS crashes
    FROM australian_accident GROUP BY 1, 2, 3
)
