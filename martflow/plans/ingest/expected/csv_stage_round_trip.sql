SELECT poi_id,
       CASE WHEN poi_name NOT IN (FROM tokens) THEN poi_name END AS poi_name,
       CASE WHEN brand NOT IN (FROM tokens) THEN brand END AS brand,
       CASE WHEN tags NOT IN (FROM tokens) THEN tags END AS tags,
       CASE WHEN source NOT IN (FROM tokens) THEN source END AS source,
       CASE WHEN address NOT IN (FROM tokens) THEN address END AS address,
       CASE WHEN district NOT IN (FROM tokens) THEN district END AS district,
       CASE WHEN regency NOT IN (FROM tokens) THEN regency END AS regency,
       CASE WHEN province NOT IN (FROM tokens) THEN province END AS province,
       nullif(latitude, 'NaN'::DOUBLE) AS latitude, nullif(longitude, 'NaN'::DOUBLE) AS longitude, updated_at
FROM data_services
