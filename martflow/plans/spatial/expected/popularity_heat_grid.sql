WITH cells AS (
    SELECT cell_y, cell_x, count(*) AS places, sum(peak)::BIGINT AS popularity
    FROM (
        SELECT floor(location_lat * 100)::BIGINT AS cell_y, floor(location_lng * 100)::BIGINT AS cell_x, place_id,
               max(total_popular_time) AS peak
        FROM busy
        WHERE location_lat BETWEEN -90 AND 90 AND location_lng BETWEEN -180 AND 180
          AND (location_lat <> 0 OR location_lng <> 0)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT own.*, sum(near.popularity)::BIGINT AS area_popularity
FROM cells own
JOIN cells near ON near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1 AND abs(near.cell_x - own.cell_x) <= 1
GROUP BY ALL
