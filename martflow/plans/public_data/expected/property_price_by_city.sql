SELECT state, city, count(*) AS listings, quantile_cont(amount, 0.25) AS price_p25,
       quantile_cont(amount, 0.5) AS price_median, quantile_cont(amount, 0.75) AS price_p75
FROM (
    SELECT upper(trim(state, ' ')) AS state, upper(trim(city, ' ')) AS city, listing_id,
           first(amount ORDER BY RunDate DESC NULLS LAST, amount DESC) AS amount
    FROM sightings WHERE amount IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2, 3
)
GROUP BY 1, 2
