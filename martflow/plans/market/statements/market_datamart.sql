-- Each district's class-A residents beside its retail outlets, from the cleaned layer.
-- Outlets are counted per spelling, so a district that is written in two ways gets two rows.
WITH residents (district_name, class_a) AS (
    SELECT Kecamatan, sum(Total_SES_A) FROM demografi GROUP BY Kecamatan
),
outlets (spelling, named_outlets) AS (
    SELECT district, count(poi_name) FROM data_services GROUP BY district
)
SELECT coalesce(district_name, upper(spelling)) AS kecamatan,
       coalesce(class_a, 0) AS total_ses_a,
       coalesce(named_outlets, 0) AS total_poi
FROM residents FULL JOIN outlets ON district_name = upper(spelling);
