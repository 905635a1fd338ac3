SELECT row_id, coalesce(COLUMNS('^(Code|Label|Year)$'), 0),
       coalesce(try_cast(trunc(COLUMNS('_no$')) AS BIGINT), 0),
       coalesce(COLUMNS('_(pct|persons_km2|years|rate)$'), 0),
       '2024-12-14 07:00:00' AS extracted_at
FROM sheet_numbers
