SELECT objectid, lls2020_desa AS village, first_sen19_pop_a AS ses_a, rank() OVER leading_rows AS ses_rank,
       (sum(first_sen19_pop_a) OVER leading_rows)::BIGINT AS cumulative_ses_a,
       sum(first_sen19_pop_a) OVER leading_rows / sum(first_sen19_pop_a) OVER () AS cumulative_share
FROM demografi WHERE first_sen19_pop_a > 0
WINDOW leading_rows AS (ORDER BY first_sen19_pop_a DESC)
