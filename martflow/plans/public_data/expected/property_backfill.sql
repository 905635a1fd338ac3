SELECT seen::DATE AS run_date, count(*) AS row_count, count(DISTINCT listing_id) AS listings,
       count(*) FILTER (digits > 0) AS priced_rows
FROM sightings WHERE seen IS NOT NULL GROUP BY 1
