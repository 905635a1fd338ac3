SELECT * REPLACE (coalesce(try_cast(regexp_replace(Speed_Limit, '\D', '', 'g') AS BIGINT), 0) AS Speed_Limit),
       '2024-12-14 07:00:00' AS extracted_at
FROM kept_accident_columns
