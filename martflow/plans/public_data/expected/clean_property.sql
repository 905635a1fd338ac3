SELECT * REPLACE (
           coalesce(try_cast(regexp_replace(price, '\D', '', 'g') AS BIGINT), 0) AS price,
           lower(listing_agency) AS listing_agency,
           RunDate::TIMESTAMP AS RunDate
       ),
       '2024-12-14 07:00:00' AS extracted_at
FROM kept_property_columns
