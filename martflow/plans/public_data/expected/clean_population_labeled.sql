SELECT *, '2024-12-14 07:00:00' AS extracted_at
FROM (SELECT row_id, if(Code = '-', '0', Code) AS Code, if(Label = '-', '0', Label) AS Label, Year FROM sheet)
JOIN (
    SELECT row_id, coalesce(try_cast(trunc(COLUMNS('_no$')) AS BIGINT), 0),
           coalesce(COLUMNS('_(pct|persons_km2|years|rate)$'), 0)
    FROM sheet_numbers
) USING (row_id)
