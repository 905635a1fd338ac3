-- Terms that the statements in the "expected" folders have in common (DuckDB).
WITH tokens (token) AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
),
retail AS (
    FROM data_services WHERE source IS NOT NULL AND contains(tags, 'Retail') AND address NOT IN (FROM tokens)
),
placed AS (
    FROM demografi
    WHERE lls2020_prov NOT IN (FROM tokens) AND lls2020_kabkot NOT IN (FROM tokens) AND lls2020_kec NOT IN (FROM tokens)
),
busy AS (
    FROM favorite_place
    WHERE total_popular_time >= 1000 AND searchString IN ('restoran Surabaya', 'perbelanjaan Surabaya')
),
categories AS (
    SELECT categories_0, sum(total_popular_time)::BIGINT AS total_popular_time
    FROM busy WHERE categories_0 NOT IN (FROM tokens) GROUP BY 1
),
ses AS (
    SELECT lls2020_prov AS "Provinsi", lls2020_kabkot AS "Kab/Kota", lls2020_kec AS "Kecamatan",
           sum(coalesce(first_sen19_pop_a, 0))::BIGINT AS "Total_SES_A"
    FROM placed GROUP BY 1, 2, 3
),
mart AS (
    SELECT coalesce(census.name, shops.name) AS kecamatan,
           coalesce(residents, 0)::BIGINT AS total_ses_a, coalesce(named, 0) AS total_poi
    FROM (SELECT "Kecamatan" AS name, sum("Total_SES_A") AS residents FROM ses GROUP BY 1) census
    FULL JOIN (
        SELECT upper(spelling) AS name, count(*) FILTER (is_named) AS named
        FROM (
            SELECT CASE WHEN district NOT IN (FROM tokens) THEN district END AS spelling,
                   poi_name NOT IN (FROM tokens) AS is_named
            FROM retail
        )
        GROUP BY spelling
    ) shops ON census.name = shops.name
),
keyed_villages AS (
    SELECT upper(trim(lls2020_prov, ' ')) AS province, upper(trim(lls2020_kabkot, ' ')) AS regency,
           upper(trim(lls2020_kec, ' ')) AS district, *
    FROM placed
),
keyed_retail AS (
    SELECT * REPLACE (
        upper(trim(province, ' ')) AS province, upper(trim(regency, ' ')) AS regency,
        upper(trim(district, ' ')) AS district
    )
    FROM retail
    WHERE province NOT IN (FROM tokens) AND regency NOT IN (FROM tokens) AND district NOT IN (FROM tokens)
),
district_totals AS (
    SELECT province, regency, district, coalesce(residents, 0)::BIGINT AS population,
           coalesce(class_a, 0)::BIGINT AS total_ses_a, coalesce(named, 0) AS total_poi
    FROM (
        SELECT province, regency, district, sum(first_d19_jumlah_pen) AS residents, sum(first_sen19_pop_a) AS class_a
        FROM keyed_villages GROUP BY ALL
    ) FULL JOIN (
        SELECT province, regency, district, count(*) AS named
        FROM keyed_retail WHERE poi_name NOT IN (FROM tokens) GROUP BY ALL
    ) USING (province, regency, district)
),
current_pois AS (
    FROM data_services
    QUALIFY row_number() OVER (
        PARTITION BY poi_id
        ORDER BY updated_at DESC NULLS LAST, poi_name DESC NULLS LAST, brand DESC NULLS LAST, tags DESC NULLS LAST,
                 source DESC NULLS LAST, address DESC NULLS LAST, district DESC NULLS LAST, regency DESC NULLS LAST,
                 province DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST
    ) = 1
),
village_vertices AS (
    SELECT objectid, split_part(vertex, ' ', 1)::DOUBLE AS x, split_part(vertex, ' ', 2)::DOUBLE AS y
    FROM (SELECT objectid, unnest(regexp_extract_all("WKT", '-?[0-9.]+ -?[0-9.]+')) AS vertex FROM demografi
          WHERE regexp_full_match("WKT", '(MULTI)?POLYGON \(\(.*\)\)'))
),
village_centres AS (
    SELECT objectid, first_sen19_pop_a AS ses_a, (min(y) + max(y)) / 2 AS latitude, (min(x) + max(x)) / 2 AS longitude,
           radians(latitude) AS north, radians(longitude) AS east
    FROM village_vertices JOIN demografi USING (objectid) GROUP BY 1, 2
),
district_edges AS (
    SELECT district_id, split_part(one, ' ', 1)::DOUBLE AS x1, split_part(one, ' ', 2)::DOUBLE AS y1,
           split_part(other, ' ', 1)::DOUBLE AS x2, split_part(other, ' ', 2)::DOUBLE AS y2
    FROM (
        SELECT district_id, unnest(ring[:-2]) AS one, unnest(ring[2:]) AS other
        FROM (
            SELECT district_id,
                   regexp_extract_all(unnest(regexp_extract_all(geometry, '\([^()]+\)')), '-?[0-9.]+ -?[0-9.]+') AS ring
            FROM district WHERE regexp_full_match(geometry, '(MULTI)?POLYGON \(\(.*\)\)')
        )
    )
),
located AS (
    SELECT latitude, longitude, min(district_id) AS district_id
    FROM (
        SELECT latitude, longitude, district_id
        FROM (SELECT latitude, longitude FROM data_services UNION SELECT latitude, longitude FROM village_centres)
        JOIN district_edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
          AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
        GROUP BY ALL HAVING count(*) % 2 = 1
    )
    GROUP BY ALL
),
kept_accident_columns AS (
    SELECT * EXCLUDE (
        National_Road_Type, National_Remoteness_Areas, SA4_Name_2016, National_LGA_Name_2017,
        Heavy_Rigid_Truck_Involvement
    )
    FROM australian_accident
),
kept_property_columns AS (
    SELECT listing_id, property_type, listing_agency, price, address, city, state, zip_code,
           bedroom_count, bathroom_count, parking_count, RunDate
    FROM australian_property
),
sightings AS (
    SELECT *,
           CASE WHEN regexp_full_match(RunDate, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(RunDate, '%Y-%m-%d %H:%M:%S') END AS seen,
           CASE WHEN regexp_full_match(price, '\$,*(\d,*){1,12}')
                THEN regexp_replace(price, '\D', '', 'g')::BIGINT END AS amount,
           coalesce(try_cast(regexp_replace(price, '\D', '', 'g') AS BIGINT), 0) AS digits
    FROM australian_property
),
sheet AS (
    FROM australian_population QUALIFY row_number() OVER (ORDER BY row_id DESC) > 6
),
sheet_numbers AS (
    SELECT row_id, try_cast(regexp_extract(
        replace(COLUMNS(* EXCLUDE row_id)::VARCHAR, ',', ''), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
    ) AS DOUBLE)
    FROM sheet
),
revised AS (
    SELECT sheet.Code AS code, sheet.Year AS year, sheet.Label AS label,
           try_cast(trunc(sheet_numbers.Persons_no) AS BIGINT) AS persons
    FROM sheet JOIN sheet_numbers USING (row_id)
    WHERE sheet.Code IS NOT NULL AND sheet.Year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet.Code, sheet.Year ORDER BY row_id DESC) = 1
)
