WITH brands AS (
    SELECT province, regency, upper(trim(brand, ' ')) AS brand, list(DISTINCT district) AS served
    FROM keyed_retail WHERE brand NOT IN (FROM tokens) GROUP BY 1, 2, 3
)
SELECT province, regency, district, brand, len(served) AS districts_served,
       sum(coalesce(first_sen19_pop_a, 0))::BIGINT AS total_ses_a
FROM keyed_villages JOIN brands USING (province, regency)
WHERE len(served) >= 2 AND NOT list_contains(served, district)
GROUP BY ALL
