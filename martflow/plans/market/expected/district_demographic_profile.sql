WITH villages AS (
    SELECT province, regency, district, coalesce(COLUMNS('^first_(d19|sen19)_'), 0),
           first_lls2021_avg_income AS income, first_lls2021_avg_expend AS spending, first_d19_jumlah_pen AS people
    FROM keyed_villages
)
SELECT province, regency, district, count(*) AS records, sum(first_d19_jumlah_pen)::BIGINT AS population,
       sum(first_d19_u15 + first_d19_u20 + first_d19_u25
           + first_d19_u30 + first_d19_u35 + first_d19_u40)::BIGINT AS aged_15_44,
       sum(first_d19_pelajar_ma)::BIGINT AS students, sum(first_sen19_pop_a + first_sen19_pop_b)::BIGINT AS class_ab,
       CASE WHEN population > 0 THEN class_ab / population END AS class_ab_share,
       sum(income * people) FILTER (people > 0 AND isfinite(income))
           / sum(people) FILTER (people > 0 AND isfinite(income)) AS mean_income,
       sum(spending * people) FILTER (people > 0 AND isfinite(spending))
           / sum(people) FILTER (people > 0 AND isfinite(spending)) AS mean_spending
FROM villages GROUP BY 1, 2, 3
