WITH listed AS (
    SELECT upper(trim(state, ' ')) AS state, upper(trim(city, ' ')) AS city,
           lower(trim(listing_agency, ' ')) AS agency, listing_id
    FROM australian_property
)
SELECT state, city, row_number() OVER (PARTITION BY state, city ORDER BY listings DESC, agency)::INT AS position,
       agency, listings, listings / in_city AS share
FROM (SELECT state, city, agency, count(DISTINCT listing_id) AS listings FROM listed WHERE agency <> '' GROUP BY ALL)
JOIN (SELECT state, city, count(DISTINCT listing_id) AS in_city FROM listed GROUP BY ALL) USING (state, city)
QUALIFY position <= 3
