SELECT listing_id, RunDate, price,
       CASE WHEN seen IS NULL THEN 'bad_run_date'
            WHEN coalesce(len(runs), 0) = 0 THEN 'no_price'
            WHEN len(runs) > 1 OR length(runs[1]) > 18 OR regexp_matches(replace(price, ',', ''), '\d[kKmM]')
            THEN 'distorted_price' END AS reason
FROM (SELECT *, regexp_extract_all(replace(price, ',', ''), '\d+') AS runs FROM sightings)
WHERE reason IS NOT NULL
