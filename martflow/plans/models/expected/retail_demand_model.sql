WITH logs AS (
    SELECT *, ln(population) AS p, ln(total_ses_a) AS a, ln(1 + total_poi) AS y
    FROM district_totals WHERE population > 0 AND total_ses_a > 0
),
fit AS (
    SELECT var_pop(p) * var_pop(a) - pow(covar_pop(p, a), 2) AS determinant,
           (var_pop(a) * covar_pop(p, y) - covar_pop(p, a) * covar_pop(a, y)) / determinant AS by_population,
           (var_pop(p) * covar_pop(a, y) - covar_pop(p, a) * covar_pop(p, y)) / determinant AS by_class_a,
           avg(y) - by_population * avg(p) - by_class_a * avg(a) AS constant
    FROM logs
)
SELECT province, regency, district, population, total_ses_a, total_poi,
       exp(constant + by_population * p + by_class_a * a) - 1 AS expected_poi,
       (1 + total_poi) / (1 + expected_poi) AS supply_ratio
FROM logs, fit
