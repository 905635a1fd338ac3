SELECT objectid, 'missing_place' AS rule FROM demografi ANTI JOIN placed USING (objectid)
UNION ALL
SELECT objectid, 'null_count' FROM demografi WHERE first_d19_jumlah_pen IS NULL OR first_sen19_pop_a IS NULL
UNION ALL
SELECT objectid, 'negative_count' FROM demografi WHERE first_d19_jumlah_pen < 0 OR first_sen19_pop_a < 0
UNION ALL
SELECT objectid, 'class_a_split' FROM demografi WHERE first_sen19_pop_a1 + first_sen19_pop_a2 <> first_sen19_pop_a
UNION ALL
SELECT objectid, 'exceeds_population' FROM demografi WHERE first_sen19_pop_a + first_sen19_pop_b > first_d19_jumlah_pen
UNION ALL
SELECT unnest(ids[2:]), 'repeated_village'
FROM (SELECT * EXCLUDE (objectid), list(objectid ORDER BY objectid) AS ids FROM demografi GROUP BY ALL)
