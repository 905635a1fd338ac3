WITH pieces AS (
    SELECT DISTINCT upper(trim(district, ' ')) AS district, poi_id,
           lower(trim(unnest(string_split(tags, ',')), ' ')) AS tag
    FROM retail WHERE retail.district NOT IN (FROM tokens)
),
districts AS (SELECT district, count(DISTINCT poi_id) AS all_outlets FROM pieces GROUP BY 1),
trades AS (SELECT district, tag, count(*) AS outlets FROM pieces WHERE tag NOT IN ('', 'retail') GROUP BY 1, 2)
SELECT district, tag, outlets, outlets / all_outlets AS share,
       outlets / all_outlets / (sum(outlets) OVER (PARTITION BY tag) / (SELECT sum(all_outlets) FROM districts)) AS lift
FROM trades JOIN districts USING (district)
