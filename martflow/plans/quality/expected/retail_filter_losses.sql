SELECT province, count(*) AS source_rows, count(*) FILTER (NOT sourced) AS no_source,
       count(*) FILTER (sourced AND NOT tagged) AS not_retail,
       count(*) FILTER (sourced AND tagged AND NOT addressed) AS no_address,
       count(*) FILTER (sourced AND tagged AND addressed) AS kept,
       count(*) FILTER (sourced AND NOT tagged AND contains(lower(tags), 'retail')) AS wrong_case
FROM (
    SELECT CASE WHEN province NOT IN (FROM tokens) THEN upper(trim(province, ' ')) END AS province, tags,
           source IS NOT NULL AS sourced, coalesce(contains(tags, 'Retail'), false) AS tagged,
           coalesce(address NOT IN (FROM tokens), false) AS addressed
    FROM data_services
)
GROUP BY 1
