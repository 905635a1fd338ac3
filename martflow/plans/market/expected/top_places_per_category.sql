SELECT category, row_number() OVER (PARTITION BY category ORDER BY peak_popularity DESC, place_id)::INT AS position,
       place_id, title, peak_popularity
FROM (
    SELECT categories_0 AS category, place_id, min(title) FILTER (title NOT IN (FROM tokens)) AS title,
           max(total_popular_time) AS peak_popularity
    FROM busy WHERE categories_0 NOT IN (FROM tokens) GROUP BY 1, 2
)
QUALIFY position <= 10
