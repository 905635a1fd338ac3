SELECT kecamatan, province, regency, count(*) OVER same_name AS namesakes, own_ses_a,
       (sum(own_ses_a) OVER same_name)::BIGINT AS combined_ses_a
FROM (
    SELECT lls2020_kec AS kecamatan, province, regency, sum(coalesce(first_sen19_pop_a, 0))::BIGINT AS own_ses_a
    FROM keyed_villages GROUP BY 1, 2, 3
)
WINDOW same_name AS (PARTITION BY kecamatan)
QUALIFY namesakes > 1
