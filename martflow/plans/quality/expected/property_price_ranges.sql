SELECT listing_id, RunDate, price, list_min(amounts) AS price_low, list_max(amounts) AS price_high
FROM (
    SELECT *, [
        try_cast(round(
            try_cast(regexp_replace(stretch, '[$,km]', '', 'g') AS DECIMAL(31, 12))
            * CASE right(stretch, 1) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END
        ) AS BIGINT)
        FOR stretch IN regexp_extract_all(lower(price), '^\d+$|\$\d[\d,]*(?:\.\d+)?[km]?')
    ] AS amounts
    FROM australian_property
)
