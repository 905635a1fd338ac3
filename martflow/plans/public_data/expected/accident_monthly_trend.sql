WITH counted AS (
    SELECT upper(trim(National_LGA_Name_2017, ' ')) AS area, make_date(Year, Month, 1) AS month_start,
           count(*) AS victims
    FROM australian_accident
    WHERE Year BETWEEN 1900 AND 2100 AND Month BETWEEN 1 AND 12 AND National_LGA_Name_2017 IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT area, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counted GROUP BY 1
)
SELECT *, (sum(victims) OVER (PARTITION BY area ORDER BY month_start ROWS 11 PRECEDING))::BIGINT AS victims_12m,
       lag(victims, 12) OVER (PARTITION BY area ORDER BY month_start) AS victims_year_before
FROM (
    SELECT area, month_start, coalesce(victims, 0) AS victims FROM calendar LEFT JOIN counted USING (area, month_start)
)
