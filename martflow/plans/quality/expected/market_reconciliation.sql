WITH census AS (
    SELECT CASE WHEN lls2020_kec NOT IN (FROM tokens) THEN lls2020_kec END AS kecamatan,
           coalesce(sum(first_sen19_pop_a), 0)::BIGINT AS census_ses_a
    FROM demografi GROUP BY 1
)
SELECT *,
       (SELECT coalesce(sum("Total_SES_A"), 0) FROM ses
        WHERE ses."Kecamatan" = census.kecamatan)::BIGINT AS cleaned_ses_a,
       (SELECT count(DISTINCT district) FROM retail
        WHERE district NOT IN (FROM tokens) AND upper(district) = census.kecamatan) AS spellings,
       (SELECT coalesce(sum(total_ses_a), 0) FROM mart
        WHERE mart.kecamatan = census.kecamatan)::BIGINT AS mart_ses_a
FROM census
