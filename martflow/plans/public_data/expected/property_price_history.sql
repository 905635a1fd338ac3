WITH observed AS (SELECT listing_id, seen, max(digits) AS price FROM sightings WHERE seen IS NOT NULL GROUP BY 1, 2),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY seen)
              - row_number() OVER (PARTITION BY listing_id, price ORDER BY seen) AS run
    FROM observed
)
SELECT listing_id, min(seen) AS valid_from,
       lead(min(seen)) OVER (PARTITION BY listing_id ORDER BY min(seen)) AS valid_to,
       price, count(*) AS observations
FROM runs GROUP BY listing_id, price, run
