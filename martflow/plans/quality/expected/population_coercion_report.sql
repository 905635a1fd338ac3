WITH cells AS (
    FROM (SELECT * EXCLUDE (Year) FROM sheet)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
),
figures AS (FROM sheet_numbers UNPIVOT (figure FOR column_name IN (COLUMNS(* EXCLUDE row_id))))
SELECT column_name, count(row_id) - count(cell) AS null_cells, count(*) FILTER (cell = '-') AS dash_cells,
       count(figure) AS number_cells, count(*) FILTER (cell <> '-' AND figure IS NULL) AS junk_cells,
       count(*) FILTER (ends_with(column_name, '_no') AND figure <> trunc(figure)) AS truncated_cells
FROM (SELECT column_name FROM (DESCRIBE australian_population) WHERE column_type = 'VARCHAR')
LEFT JOIN cells USING (column_name) LEFT JOIN figures USING (row_id, column_name)
GROUP BY 1
