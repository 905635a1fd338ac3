-- DuckDB's levenshtein counts bytes, so each pair's characters beyond ASCII are first swapped for control characters.
WITH known AS (SELECT DISTINCT lls2020_kec AS written FROM demografi WHERE lls2020_kec NOT IN (FROM tokens)),
unmatched AS (
    SELECT district, count(*) AS poi_rows, regexp_replace(upper(trim(district, ' ')), '^KEC\. ', '') AS spelling
    FROM data_services WHERE district NOT IN (FROM tokens) AND upper(district) NOT IN (FROM known) GROUP BY 1
),
pairs AS (
    SELECT district, spelling, name, regexp_replace(spelling || name, '[\x00-\x7f]', '', 'g') AS wide, narrow
    FROM unmatched, (SELECT DISTINCT upper(trim(written, ' ')) AS name FROM known),
         (SELECT string_agg(chr(code::INT), '') AS narrow FROM range(14, 32) codes (code))
    WHERE abs(length(spelling) - length(name)) <= 2
),
nearest AS (
    SELECT district, name,
           levenshtein(translate(spelling, wide, narrow), translate(name, wide, narrow))::INT AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY distance, name) = 1
)
SELECT district, poi_rows, name AS census_name, distance FROM unmatched LEFT JOIN nearest USING (district)
