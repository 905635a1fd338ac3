SELECT later.*, later.persons - earlier.persons AS change,
       CASE WHEN earlier.persons > 0 THEN change / earlier.persons END AS growth
FROM revised later LEFT JOIN revised earlier ON later.code = earlier.code AND later.year = earlier.year + 1
