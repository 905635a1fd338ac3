SELECT load_number, status, (SELECT count(*) FROM australian_property) AS row_count,
       CASE WHEN load_number = 1 THEN (SELECT string_agg(column_name, ',') FROM (DESCRIBE australian_property))
            ELSE 'listing_id,property_type,listing_agency,price,address,city,state,zip_code,'
                 || 'bedroom_count,bathroom_count,parking_count,RunDate' END AS column_names
FROM (VALUES (1, 'loaded'), (2, 'loaded'), (3, 'failed')) loads (load_number, status)
