-- Which applicant columns are kept: those whose missing fraction is at most 0.60.
WITH s AS (SELECT COLUMNS(*)::VARCHAR FROM applicants),
cells AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
p AS (SELECT "column",
             avg(CASE WHEN v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1.0 ELSE 0.0 END) AS null_fraction
      FROM cells GROUP BY "column")
SELECT "column", null_fraction, null_fraction <= 0.60 AS kept FROM p
