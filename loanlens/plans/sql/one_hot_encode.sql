-- (applicant, dummy, 0/1) for every level but the first of eight categorical columns;
-- a missing value gives 0 for every dummy of its column.
WITH a AS (
  SELECT SK_ID_CURR,
         NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
         WEEKDAY_APPR_PROCESS_START, HOUSETYPE_MODE, WALLSMATERIAL_MODE
  FROM applicants),
cells AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
t AS (SELECT SK_ID_CURR, col, CASE WHEN v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE v END AS v FROM cells),
lv AS (SELECT col, v, dense_rank() OVER (PARTITION BY col ORDER BY v) AS r
       FROM (SELECT DISTINCT col, v FROM t WHERE v IS NOT NULL)),
dummies AS (SELECT col, v FROM lv WHERE r > 1)
SELECT t.SK_ID_CURR, d.col || '_' || d.v AS dummy, CAST(coalesce(t.v = d.v, false) AS INTEGER) AS value
FROM t JOIN dummies d ON t.col = d.col
