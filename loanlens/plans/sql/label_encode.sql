-- Seven categorical columns as the 0-based rank of their text among the column's
-- sorted distinct texts (code-point order); a missing value ranks as 'nan'.
WITH a AS (
  SELECT SK_ID_CURR,
         NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, EMERGENCYSTATE_MODE, OCCUPATION_TYPE,
         ORGANIZATION_TYPE
  FROM applicants),
cells AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
t AS (SELECT SK_ID_CURR, col, CASE WHEN v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'nan' ELSE v END AS v FROM cells),
lv AS (SELECT col, v, CAST(dense_rank() OVER (PARTITION BY col ORDER BY v) - 1 AS BIGINT) AS code
       FROM (SELECT DISTINCT col, v FROM t)),
coded AS (SELECT t.SK_ID_CURR, t.col, lv.code FROM t JOIN lv ON t.col = lv.col AND t.v = lv.v)
SELECT SK_ID_CURR,
       max(code) FILTER (WHERE col = 'NAME_CONTRACT_TYPE') AS NAME_CONTRACT_TYPE,
       max(code) FILTER (WHERE col = 'CODE_GENDER') AS CODE_GENDER,
       max(code) FILTER (WHERE col = 'FLAG_OWN_CAR') AS FLAG_OWN_CAR,
       max(code) FILTER (WHERE col = 'FLAG_OWN_REALTY') AS FLAG_OWN_REALTY,
       max(code) FILTER (WHERE col = 'EMERGENCYSTATE_MODE') AS EMERGENCYSTATE_MODE,
       max(code) FILTER (WHERE col = 'OCCUPATION_TYPE') AS OCCUPATION_TYPE,
       max(code) FILTER (WHERE col = 'ORGANIZATION_TYPE') AS ORGANIZATION_TYPE
FROM coded GROUP BY SK_ID_CURR
