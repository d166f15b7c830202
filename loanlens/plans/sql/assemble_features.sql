-- One fixed-order vector per applicant: the feature-table values in manifest position order,
-- NULL as 0, and the label.
WITH rows AS (WITH pre AS (WITH src AS (SELECT * FROM applicants WHERE SK_ID_CURR IN (
  SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) = 1)
  AND TARGET IN (0, 1)),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM src) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))),
kept AS (SELECT col FROM cells GROUP BY col HAVING avg(CASE WHEN v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1.0 ELSE 0.0 END) <= 0.60),
a AS (SELECT SK_ID_CURR,
            TARGET,
            CASE WHEN NAME_CONTRACT_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_CONTRACT_TYPE END AS NAME_CONTRACT_TYPE,
            CASE WHEN CODE_GENDER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CODE_GENDER END AS CODE_GENDER,
            CASE WHEN FLAG_OWN_CAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FLAG_OWN_CAR END AS FLAG_OWN_CAR,
            CASE WHEN FLAG_OWN_REALTY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FLAG_OWN_REALTY END AS FLAG_OWN_REALTY,
            CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN,
            CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
            CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
            CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
            CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
            CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE,
            CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH,
            CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED,
            CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION,
            CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH,
            CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE,
            CAST(FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL,
            CAST(FLAG_EMP_PHONE AS DOUBLE) AS FLAG_EMP_PHONE,
            CAST(FLAG_WORK_PHONE AS DOUBLE) AS FLAG_WORK_PHONE,
            CAST(FLAG_PHONE AS DOUBLE) AS FLAG_PHONE,
            CAST(FLAG_EMAIL AS DOUBLE) AS FLAG_EMAIL,
            CASE WHEN OCCUPATION_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE OCCUPATION_TYPE END AS OCCUPATION_TYPE,
            CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS,
            CAST(REGION_RATING_CLIENT AS DOUBLE) AS REGION_RATING_CLIENT,
            CASE WHEN WEEKDAY_APPR_PROCESS_START IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE WEEKDAY_APPR_PROCESS_START END AS WEEKDAY_APPR_PROCESS_START,
            CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS HOUR_APPR_PROCESS_START,
            CASE WHEN ORGANIZATION_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ORGANIZATION_TYPE END AS ORGANIZATION_TYPE,
            CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1,
            CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
            CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3,
            CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG,
            CASE WHEN isnan(YEARS_BUILD_AVG) THEN NULL ELSE YEARS_BUILD_AVG END AS YEARS_BUILD_AVG,
            CASE WHEN isnan(COMMONAREA_AVG) THEN NULL ELSE COMMONAREA_AVG END AS COMMONAREA_AVG,
            CASE WHEN isnan(FLOORSMIN_AVG) THEN NULL ELSE FLOORSMIN_AVG END AS FLOORSMIN_AVG,
            CASE WHEN isnan(LANDAREA_AVG) THEN NULL ELSE LANDAREA_AVG END AS LANDAREA_AVG,
            CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS TOTALAREA_MODE,
            CASE WHEN EMERGENCYSTATE_MODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE EMERGENCYSTATE_MODE END AS EMERGENCYSTATE_MODE,
            CASE WHEN HOUSETYPE_MODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE HOUSETYPE_MODE END AS HOUSETYPE_MODE,
            CASE WHEN WALLSMATERIAL_MODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE WALLSMATERIAL_MODE END AS WALLSMATERIAL_MODE,
            CASE WHEN NAME_TYPE_SUITE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_TYPE_SUITE END AS NAME_TYPE_SUITE,
            CASE WHEN NAME_INCOME_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_INCOME_TYPE END AS NAME_INCOME_TYPE,
            CASE WHEN NAME_EDUCATION_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_EDUCATION_TYPE END AS NAME_EDUCATION_TYPE,
            CASE WHEN NAME_FAMILY_STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_FAMILY_STATUS END AS NAME_FAMILY_STATUS,
            CASE WHEN NAME_HOUSING_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_HOUSING_TYPE END AS NAME_HOUSING_TYPE,
            CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS OBS_30_CNT_SOCIAL_CIRCLE,
            CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END AS DEF_30_CNT_SOCIAL_CIRCLE,
            CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE,
            CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3,
            CAST(FLAG_DOCUMENT_6 AS DOUBLE) AS FLAG_DOCUMENT_6,
            CAST(FLAG_DOCUMENT_8 AS DOUBLE) AS FLAG_DOCUMENT_8,
            CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR
  FROM src),
med AS (SELECT median(CNT_CHILDREN) AS CNT_CHILDREN,
              median(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL,
              median(AMT_CREDIT) AS AMT_CREDIT,
              median(AMT_ANNUITY) AS AMT_ANNUITY,
              median(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE,
              median(REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE,
              median(DAYS_BIRTH) AS DAYS_BIRTH,
              median(DAYS_EMPLOYED) AS DAYS_EMPLOYED,
              median(DAYS_REGISTRATION) AS DAYS_REGISTRATION,
              median(DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH,
              median(OWN_CAR_AGE) AS OWN_CAR_AGE,
              median(FLAG_MOBIL) AS FLAG_MOBIL,
              median(FLAG_EMP_PHONE) AS FLAG_EMP_PHONE,
              median(FLAG_WORK_PHONE) AS FLAG_WORK_PHONE,
              median(FLAG_PHONE) AS FLAG_PHONE,
              median(FLAG_EMAIL) AS FLAG_EMAIL,
              median(CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS,
              median(REGION_RATING_CLIENT) AS REGION_RATING_CLIENT,
              median(HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START,
              median(EXT_SOURCE_1) AS EXT_SOURCE_1,
              median(EXT_SOURCE_2) AS EXT_SOURCE_2,
              median(EXT_SOURCE_3) AS EXT_SOURCE_3,
              median(APARTMENTS_AVG) AS APARTMENTS_AVG,
              median(YEARS_BUILD_AVG) AS YEARS_BUILD_AVG,
              median(COMMONAREA_AVG) AS COMMONAREA_AVG,
              median(FLOORSMIN_AVG) AS FLOORSMIN_AVG,
              median(LANDAREA_AVG) AS LANDAREA_AVG,
              median(TOTALAREA_MODE) AS TOTALAREA_MODE,
              median(OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
              median(DEF_30_CNT_SOCIAL_CIRCLE) AS DEF_30_CNT_SOCIAL_CIRCLE,
              median(DAYS_LAST_PHONE_CHANGE) AS DAYS_LAST_PHONE_CHANGE,
              median(FLAG_DOCUMENT_3) AS FLAG_DOCUMENT_3,
              median(FLAG_DOCUMENT_6) AS FLAG_DOCUMENT_6,
              median(FLAG_DOCUMENT_8) AS FLAG_DOCUMENT_8,
              median(AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR
  FROM a),
mode AS (SELECT (SELECT NAME_CONTRACT_TYPE FROM a WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE ORDER BY count(*) DESC, NAME_CONTRACT_TYPE LIMIT 1) AS NAME_CONTRACT_TYPE,
               (SELECT CODE_GENDER FROM a WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER ORDER BY count(*) DESC, CODE_GENDER LIMIT 1) AS CODE_GENDER,
               (SELECT FLAG_OWN_CAR FROM a WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR ORDER BY count(*) DESC, FLAG_OWN_CAR LIMIT 1) AS FLAG_OWN_CAR,
               (SELECT FLAG_OWN_REALTY FROM a WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY ORDER BY count(*) DESC, FLAG_OWN_REALTY LIMIT 1) AS FLAG_OWN_REALTY,
               (SELECT OCCUPATION_TYPE FROM a WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE ORDER BY count(*) DESC, OCCUPATION_TYPE LIMIT 1) AS OCCUPATION_TYPE,
               (SELECT WEEKDAY_APPR_PROCESS_START FROM a WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START ORDER BY count(*) DESC, WEEKDAY_APPR_PROCESS_START LIMIT 1) AS WEEKDAY_APPR_PROCESS_START,
               (SELECT ORGANIZATION_TYPE FROM a WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE ORDER BY count(*) DESC, ORGANIZATION_TYPE LIMIT 1) AS ORGANIZATION_TYPE,
               (SELECT EMERGENCYSTATE_MODE FROM a WHERE EMERGENCYSTATE_MODE IS NOT NULL GROUP BY EMERGENCYSTATE_MODE ORDER BY count(*) DESC, EMERGENCYSTATE_MODE LIMIT 1) AS EMERGENCYSTATE_MODE,
               (SELECT HOUSETYPE_MODE FROM a WHERE HOUSETYPE_MODE IS NOT NULL GROUP BY HOUSETYPE_MODE ORDER BY count(*) DESC, HOUSETYPE_MODE LIMIT 1) AS HOUSETYPE_MODE,
               (SELECT WALLSMATERIAL_MODE FROM a WHERE WALLSMATERIAL_MODE IS NOT NULL GROUP BY WALLSMATERIAL_MODE ORDER BY count(*) DESC, WALLSMATERIAL_MODE LIMIT 1) AS WALLSMATERIAL_MODE,
               (SELECT NAME_TYPE_SUITE FROM a WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE ORDER BY count(*) DESC, NAME_TYPE_SUITE LIMIT 1) AS NAME_TYPE_SUITE,
               (SELECT NAME_INCOME_TYPE FROM a WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY NAME_INCOME_TYPE ORDER BY count(*) DESC, NAME_INCOME_TYPE LIMIT 1) AS NAME_INCOME_TYPE,
               (SELECT NAME_EDUCATION_TYPE FROM a WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE ORDER BY count(*) DESC, NAME_EDUCATION_TYPE LIMIT 1) AS NAME_EDUCATION_TYPE,
               (SELECT NAME_FAMILY_STATUS FROM a WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY NAME_FAMILY_STATUS ORDER BY count(*) DESC, NAME_FAMILY_STATUS LIMIT 1) AS NAME_FAMILY_STATUS,
               (SELECT NAME_HOUSING_TYPE FROM a WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY NAME_HOUSING_TYPE ORDER BY count(*) DESC, NAME_HOUSING_TYPE LIMIT 1) AS NAME_HOUSING_TYPE),
f AS (SELECT a.SK_ID_CURR,
         coalesce(a.CNT_CHILDREN, med.CNT_CHILDREN) AS CNT_CHILDREN,
         coalesce(a.AMT_INCOME_TOTAL, med.AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL,
         coalesce(a.AMT_CREDIT, med.AMT_CREDIT) AS AMT_CREDIT,
         coalesce(a.AMT_ANNUITY, med.AMT_ANNUITY) AS AMT_ANNUITY,
         coalesce(a.AMT_GOODS_PRICE, med.AMT_GOODS_PRICE) AS AMT_GOODS_PRICE,
         coalesce(a.REGION_POPULATION_RELATIVE, med.REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE,
         coalesce(a.DAYS_BIRTH, med.DAYS_BIRTH) AS DAYS_BIRTH,
         coalesce(a.DAYS_EMPLOYED, med.DAYS_EMPLOYED) AS DAYS_EMPLOYED,
         coalesce(a.DAYS_REGISTRATION, med.DAYS_REGISTRATION) AS DAYS_REGISTRATION,
         coalesce(a.DAYS_ID_PUBLISH, med.DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH,
         coalesce(a.OWN_CAR_AGE, med.OWN_CAR_AGE) AS OWN_CAR_AGE,
         coalesce(a.FLAG_MOBIL, med.FLAG_MOBIL) AS FLAG_MOBIL,
         coalesce(a.FLAG_EMP_PHONE, med.FLAG_EMP_PHONE) AS FLAG_EMP_PHONE,
         coalesce(a.FLAG_WORK_PHONE, med.FLAG_WORK_PHONE) AS FLAG_WORK_PHONE,
         coalesce(a.FLAG_PHONE, med.FLAG_PHONE) AS FLAG_PHONE,
         coalesce(a.FLAG_EMAIL, med.FLAG_EMAIL) AS FLAG_EMAIL,
         coalesce(a.CNT_FAM_MEMBERS, med.CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS,
         coalesce(a.REGION_RATING_CLIENT, med.REGION_RATING_CLIENT) AS REGION_RATING_CLIENT,
         coalesce(a.HOUR_APPR_PROCESS_START, med.HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START,
         coalesce(a.EXT_SOURCE_1, med.EXT_SOURCE_1) AS EXT_SOURCE_1,
         coalesce(a.EXT_SOURCE_2, med.EXT_SOURCE_2) AS EXT_SOURCE_2,
         coalesce(a.EXT_SOURCE_3, med.EXT_SOURCE_3) AS EXT_SOURCE_3,
         coalesce(a.APARTMENTS_AVG, med.APARTMENTS_AVG) AS APARTMENTS_AVG,
         coalesce(a.YEARS_BUILD_AVG, med.YEARS_BUILD_AVG) AS YEARS_BUILD_AVG,
         coalesce(a.COMMONAREA_AVG, med.COMMONAREA_AVG) AS COMMONAREA_AVG,
         coalesce(a.FLOORSMIN_AVG, med.FLOORSMIN_AVG) AS FLOORSMIN_AVG,
         coalesce(a.LANDAREA_AVG, med.LANDAREA_AVG) AS LANDAREA_AVG,
         coalesce(a.TOTALAREA_MODE, med.TOTALAREA_MODE) AS TOTALAREA_MODE,
         coalesce(a.OBS_30_CNT_SOCIAL_CIRCLE, med.OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
         coalesce(a.DEF_30_CNT_SOCIAL_CIRCLE, med.DEF_30_CNT_SOCIAL_CIRCLE) AS DEF_30_CNT_SOCIAL_CIRCLE,
         coalesce(a.DAYS_LAST_PHONE_CHANGE, med.DAYS_LAST_PHONE_CHANGE) AS DAYS_LAST_PHONE_CHANGE,
         coalesce(a.FLAG_DOCUMENT_3, med.FLAG_DOCUMENT_3) AS FLAG_DOCUMENT_3,
         coalesce(a.FLAG_DOCUMENT_6, med.FLAG_DOCUMENT_6) AS FLAG_DOCUMENT_6,
         coalesce(a.FLAG_DOCUMENT_8, med.FLAG_DOCUMENT_8) AS FLAG_DOCUMENT_8,
         coalesce(a.AMT_REQ_CREDIT_BUREAU_YEAR, med.AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR,
         coalesce(a.NAME_CONTRACT_TYPE, mode.NAME_CONTRACT_TYPE) AS NAME_CONTRACT_TYPE,
         coalesce(a.CODE_GENDER, mode.CODE_GENDER) AS CODE_GENDER,
         coalesce(a.FLAG_OWN_CAR, mode.FLAG_OWN_CAR) AS FLAG_OWN_CAR,
         coalesce(a.FLAG_OWN_REALTY, mode.FLAG_OWN_REALTY) AS FLAG_OWN_REALTY,
         coalesce(a.OCCUPATION_TYPE, mode.OCCUPATION_TYPE) AS OCCUPATION_TYPE,
         coalesce(a.WEEKDAY_APPR_PROCESS_START, mode.WEEKDAY_APPR_PROCESS_START) AS WEEKDAY_APPR_PROCESS_START,
         coalesce(a.ORGANIZATION_TYPE, mode.ORGANIZATION_TYPE) AS ORGANIZATION_TYPE,
         coalesce(a.EMERGENCYSTATE_MODE, mode.EMERGENCYSTATE_MODE) AS EMERGENCYSTATE_MODE,
         coalesce(a.HOUSETYPE_MODE, mode.HOUSETYPE_MODE) AS HOUSETYPE_MODE,
         coalesce(a.WALLSMATERIAL_MODE, mode.WALLSMATERIAL_MODE) AS WALLSMATERIAL_MODE,
         coalesce(a.NAME_TYPE_SUITE, mode.NAME_TYPE_SUITE) AS NAME_TYPE_SUITE,
         coalesce(a.NAME_INCOME_TYPE, mode.NAME_INCOME_TYPE) AS NAME_INCOME_TYPE,
         coalesce(a.NAME_EDUCATION_TYPE, mode.NAME_EDUCATION_TYPE) AS NAME_EDUCATION_TYPE,
         coalesce(a.NAME_FAMILY_STATUS, mode.NAME_FAMILY_STATUS) AS NAME_FAMILY_STATUS,
         coalesce(a.NAME_HOUSING_TYPE, mode.NAME_HOUSING_TYPE) AS NAME_HOUSING_TYPE
  FROM a, med, mode),
caps AS (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.99) AS AMT_INCOME_TOTAL, quantile_cont(AMT_CREDIT, 0.99) AS AMT_CREDIT, quantile_cont(AMT_ANNUITY, 0.99) AS AMT_ANNUITY FROM f),
emp AS (SELECT median(DAYS_EMPLOYED) AS m FROM f WHERE DAYS_EMPLOYED <> 365243),
num AS (
  SELECT f.SK_ID_CURR, 'CNT_CHILDREN' AS src, 'CNT_CHILDREN' AS feature, CAST(f.CNT_CHILDREN AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_INCOME_TOTAL' AS src, 'AMT_INCOME_TOTAL' AS feature, CAST(CASE WHEN f.AMT_INCOME_TOTAL > caps.AMT_INCOME_TOTAL THEN caps.AMT_INCOME_TOTAL ELSE f.AMT_INCOME_TOTAL END AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_CREDIT' AS src, 'AMT_CREDIT' AS feature, CAST(CASE WHEN f.AMT_CREDIT > caps.AMT_CREDIT THEN caps.AMT_CREDIT ELSE f.AMT_CREDIT END AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_ANNUITY' AS src, 'AMT_ANNUITY' AS feature, CAST(CASE WHEN f.AMT_ANNUITY > caps.AMT_ANNUITY THEN caps.AMT_ANNUITY ELSE f.AMT_ANNUITY END AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_GOODS_PRICE' AS src, 'AMT_GOODS_PRICE' AS feature, CAST(f.AMT_GOODS_PRICE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'REGION_POPULATION_RELATIVE' AS src, 'REGION_POPULATION_RELATIVE' AS feature, CAST(f.REGION_POPULATION_RELATIVE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_BIRTH' AS src, 'DAYS_BIRTH' AS feature, CAST(f.DAYS_BIRTH AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_EMPLOYED' AS src, 'DAYS_EMPLOYED' AS feature, CAST(CASE WHEN f.DAYS_EMPLOYED = 365243 THEN emp.m ELSE f.DAYS_EMPLOYED END AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_REGISTRATION' AS src, 'DAYS_REGISTRATION' AS feature, CAST(f.DAYS_REGISTRATION AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_ID_PUBLISH' AS src, 'DAYS_ID_PUBLISH' AS feature, CAST(f.DAYS_ID_PUBLISH AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'OWN_CAR_AGE' AS src, 'OWN_CAR_AGE' AS feature, CAST(f.OWN_CAR_AGE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_MOBIL' AS src, 'FLAG_MOBIL' AS feature, CAST(f.FLAG_MOBIL AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_EMP_PHONE' AS src, 'FLAG_EMP_PHONE' AS feature, CAST(f.FLAG_EMP_PHONE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_WORK_PHONE' AS src, 'FLAG_WORK_PHONE' AS feature, CAST(f.FLAG_WORK_PHONE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_PHONE' AS src, 'FLAG_PHONE' AS feature, CAST(f.FLAG_PHONE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_EMAIL' AS src, 'FLAG_EMAIL' AS feature, CAST(f.FLAG_EMAIL AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'CNT_FAM_MEMBERS' AS src, 'CNT_FAM_MEMBERS' AS feature, CAST(f.CNT_FAM_MEMBERS AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'REGION_RATING_CLIENT' AS src, 'REGION_RATING_CLIENT' AS feature, CAST(f.REGION_RATING_CLIENT AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'HOUR_APPR_PROCESS_START' AS src, 'HOUR_APPR_PROCESS_START' AS feature, CAST(f.HOUR_APPR_PROCESS_START AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'EXT_SOURCE_1' AS src, 'EXT_SOURCE_1' AS feature, CAST(f.EXT_SOURCE_1 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'EXT_SOURCE_2' AS src, 'EXT_SOURCE_2' AS feature, CAST(f.EXT_SOURCE_2 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'EXT_SOURCE_3' AS src, 'EXT_SOURCE_3' AS feature, CAST(f.EXT_SOURCE_3 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'APARTMENTS_AVG' AS src, 'APARTMENTS_AVG' AS feature, CAST(f.APARTMENTS_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'YEARS_BUILD_AVG' AS src, 'YEARS_BUILD_AVG' AS feature, CAST(f.YEARS_BUILD_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'COMMONAREA_AVG' AS src, 'COMMONAREA_AVG' AS feature, CAST(f.COMMONAREA_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLOORSMIN_AVG' AS src, 'FLOORSMIN_AVG' AS feature, CAST(f.FLOORSMIN_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'LANDAREA_AVG' AS src, 'LANDAREA_AVG' AS feature, CAST(f.LANDAREA_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'TOTALAREA_MODE' AS src, 'TOTALAREA_MODE' AS feature, CAST(f.TOTALAREA_MODE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'OBS_30_CNT_SOCIAL_CIRCLE' AS src, 'OBS_30_CNT_SOCIAL_CIRCLE' AS feature, CAST(f.OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DEF_30_CNT_SOCIAL_CIRCLE' AS src, 'DEF_30_CNT_SOCIAL_CIRCLE' AS feature, CAST(f.DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_LAST_PHONE_CHANGE' AS src, 'DAYS_LAST_PHONE_CHANGE' AS feature, CAST(f.DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_DOCUMENT_3' AS src, 'FLAG_DOCUMENT_3' AS feature, CAST(f.FLAG_DOCUMENT_3 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_DOCUMENT_6' AS src, 'FLAG_DOCUMENT_6' AS feature, CAST(f.FLAG_DOCUMENT_6 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_DOCUMENT_8' AS src, 'FLAG_DOCUMENT_8' AS feature, CAST(f.FLAG_DOCUMENT_8 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS src, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS feature, CAST(f.AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS value FROM f, caps, emp),
lab AS (
  SELECT f.SK_ID_CURR, 'NAME_CONTRACT_TYPE' AS src, 'NAME_CONTRACT_TYPE' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT NAME_CONTRACT_TYPE AS v FROM f)) l ON f.NAME_CONTRACT_TYPE = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'CODE_GENDER' AS src, 'CODE_GENDER' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT CODE_GENDER AS v FROM f)) l ON f.CODE_GENDER = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_OWN_CAR' AS src, 'FLAG_OWN_CAR' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT FLAG_OWN_CAR AS v FROM f)) l ON f.FLAG_OWN_CAR = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_OWN_REALTY' AS src, 'FLAG_OWN_REALTY' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT FLAG_OWN_REALTY AS v FROM f)) l ON f.FLAG_OWN_REALTY = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'EMERGENCYSTATE_MODE' AS src, 'EMERGENCYSTATE_MODE' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT EMERGENCYSTATE_MODE AS v FROM f)) l ON f.EMERGENCYSTATE_MODE = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'OCCUPATION_TYPE' AS src, 'OCCUPATION_TYPE' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT OCCUPATION_TYPE AS v FROM f)) l ON f.OCCUPATION_TYPE = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'ORGANIZATION_TYPE' AS src, 'ORGANIZATION_TYPE' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT ORGANIZATION_TYPE AS v FROM f)) l ON f.ORGANIZATION_TYPE = l.v),
derived AS (
  SELECT SK_ID_CURR, 'DAYS_BIRTH' AS src, 'age' AS feature, abs(DAYS_BIRTH) / 365.0 AS value FROM f
  UNION ALL SELECT SK_ID_CURR, 'DAYS_EMPLOYED', 'DAYS_EMPLOYED_ANOMALY',
         CASE WHEN DAYS_EMPLOYED = 365243 THEN 1.0 ELSE 0.0 END FROM f
  UNION ALL SELECT SK_ID_CURR, 'DAYS_EMPLOYED', 'EMPLOYED_YEARS',
         abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN emp.m ELSE DAYS_EMPLOYED END) / 365.0 FROM f, emp),
dummies AS (
  SELECT f.SK_ID_CURR, 'NAME_TYPE_SUITE' AS src, 'NAME_TYPE_SUITE_' || l.v AS feature, CASE WHEN f.NAME_TYPE_SUITE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_TYPE_SUITE AS v FROM f WHERE NAME_TYPE_SUITE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'NAME_INCOME_TYPE' AS src, 'NAME_INCOME_TYPE_' || l.v AS feature, CASE WHEN f.NAME_INCOME_TYPE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_INCOME_TYPE AS v FROM f WHERE NAME_INCOME_TYPE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'NAME_EDUCATION_TYPE' AS src, 'NAME_EDUCATION_TYPE_' || l.v AS feature, CASE WHEN f.NAME_EDUCATION_TYPE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_EDUCATION_TYPE AS v FROM f WHERE NAME_EDUCATION_TYPE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'NAME_FAMILY_STATUS' AS src, 'NAME_FAMILY_STATUS_' || l.v AS feature, CASE WHEN f.NAME_FAMILY_STATUS = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_FAMILY_STATUS AS v FROM f WHERE NAME_FAMILY_STATUS IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'NAME_HOUSING_TYPE' AS src, 'NAME_HOUSING_TYPE_' || l.v AS feature, CASE WHEN f.NAME_HOUSING_TYPE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_HOUSING_TYPE AS v FROM f WHERE NAME_HOUSING_TYPE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'WEEKDAY_APPR_PROCESS_START' AS src, 'WEEKDAY_APPR_PROCESS_START_' || l.v AS feature, CASE WHEN f.WEEKDAY_APPR_PROCESS_START = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT WEEKDAY_APPR_PROCESS_START AS v FROM f WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'HOUSETYPE_MODE' AS src, 'HOUSETYPE_MODE_' || l.v AS feature, CASE WHEN f.HOUSETYPE_MODE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT HOUSETYPE_MODE AS v FROM f WHERE HOUSETYPE_MODE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'WALLSMATERIAL_MODE' AS src, 'WALLSMATERIAL_MODE_' || l.v AS feature, CASE WHEN f.WALLSMATERIAL_MODE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT WALLSMATERIAL_MODE AS v FROM f WHERE WALLSMATERIAL_MODE IS NOT NULL)) WHERE r > 1) l),
allf AS (SELECT * FROM num WHERE src NOT IN ('NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'EMERGENCYSTATE_MODE', 'OCCUPATION_TYPE', 'ORGANIZATION_TYPE', 'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE', 'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'HOUSETYPE_MODE', 'WALLSMATERIAL_MODE')
         UNION ALL SELECT * FROM lab UNION ALL SELECT * FROM derived UNION ALL SELECT * FROM dummies)
SELECT SK_ID_CURR, feature, value FROM allf WHERE src IN (SELECT col FROM kept)),
keys AS (SELECT SK_ID_CURR, TARGET FROM applicants WHERE SK_ID_CURR IN (
  SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) = 1)
  AND TARGET IN (0, 1)),
base AS (SELECT SK_ID_CURR,
                max(value) FILTER (WHERE feature = 'AMT_CREDIT') AS cred,
                max(value) FILTER (WHERE feature = 'AMT_INCOME_TOTAL') AS inc,
                max(value) FILTER (WHERE feature = 'AMT_ANNUITY') AS ann,
                max(value) FILTER (WHERE feature = 'age') AS age,
                max(value) FILTER (WHERE feature = 'EMPLOYED_YEARS') AS emp
         FROM pre GROUP BY SK_ID_CURR),
ratios AS (
  SELECT SK_ID_CURR, 'CREDIT_INCOME_RATIO' AS feature, cred / nullif(inc, 0) AS value FROM base
  UNION ALL SELECT SK_ID_CURR, 'ANNUITY_INCOME_RATIO', ann / nullif(inc, 0) FROM base
  UNION ALL SELECT SK_ID_CURR, 'CREDIT_TERM', cred / nullif(ann, 0) FROM base
  UNION ALL SELECT SK_ID_CURR, 'DAYS_EMPLOYED_RATIO', emp / nullif(age, 0) FROM base
  UNION ALL SELECT SK_ID_CURR, 'AGE_INCOME_RATIO', age / nullif(inc, 0) FROM base),
hist AS (
  SELECT * FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM (WITH b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, CREDIT_DAY_OVERDUE,
         CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS overdue_amt,
         CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS credit_sum,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt
  FROM bureau_credits WHERE SK_ID_CURR IS NOT NULL),
t AS (
  SELECT SK_ID_CURR,
         count(SK_ID_BUREAU) AS TOTAL_CREDITS,
         count(SK_ID_BUREAU) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_CREDITS,
         count(SK_ID_BUREAU) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_CREDITS,
         CAST(coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS T,
         CAST(coalesce(max(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS M,
         CAST(coalesce(sum(overdue_amt), 0) AS DOUBLE) AS TOTAL_OVERDUE_AMT,
         CAST(coalesce(sum(credit_sum), 0) AS DOUBLE) AS TOTAL_CREDIT_SUM,
         greatest(CAST(coalesce(sum(debt), 0) AS DOUBLE), 0.0) AS TOTAL_DEBT_SUM
  FROM b GROUP BY SK_ID_CURR),
caps AS (SELECT quantile_cont(T, 0.99) AS cap_t, quantile_cont(M, 0.99) AS cap_m FROM t)
SELECT SK_ID_CURR, TOTAL_CREDITS, ACTIVE_CREDITS, CLOSED_CREDITS,
       CASE WHEN T > cap_t THEN cap_t ELSE T END AS TOTAL_DAYS_OVERDUE,
       CASE WHEN M > cap_m THEN cap_m ELSE M END AS MAX_DAYS_OVERDUE,
       TOTAL_OVERDUE_AMT, TOTAL_CREDIT_SUM, TOTAL_DEBT_SUM,
       CASE WHEN TOTAL_CREDIT_SUM = 0 THEN 0.0 ELSE greatest(TOTAL_DEBT_SUM / TOTAL_CREDIT_SUM, 0.0) END
         AS DEBT_TO_CREDIT_RATIO
FROM t, caps))
  UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
  UNION ALL
  SELECT * FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM (WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS, DAYS_DECISION,
         CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS app,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred,
         CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS cnt
  FROM prior_applications WHERE SK_ID_CURR IS NOT NULL),
r AS (
  SELECT *, CASE WHEN app = 0 THEN 0.0 WHEN app IS NULL OR cred IS NULL THEN NULL ELSE cred / app END AS ratio
  FROM p)
SELECT SK_ID_CURR,
       count(SK_ID_PREV) AS TOTAL_PREV_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS APPROVED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS REFUSED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Canceled') AS CANCELLED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Unused offer') AS UNUSED_APPS,
       coalesce(avg(app), 0.0) AS MEAN_AMT_APPLICATION,
       coalesce(max(app), 0.0) AS MAX_AMT_APPLICATION,
       coalesce(avg(cred), 0.0) AS MEAN_AMT_CREDIT,
       coalesce(max(cred), 0.0) AS MAX_AMT_CREDIT,
       coalesce(avg(ratio), 0.0) AS MEAN_CREDIT_APP_RATIO,
       CAST(coalesce(max(DAYS_DECISION), 0) AS BIGINT) AS RECENT_APPLICATION_DAYS,
       coalesce(avg(cnt), 0.0) AS MEAN_CNT_PAYMENT
FROM r GROUP BY SK_ID_CURR))
  UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
  UNION ALL
  SELECT * FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM (WITH i AS (
  SELECT SK_ID_CURR, NUM_INSTALMENT_NUMBER,
         CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS inst,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS pay,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) OR isnan(DAYS_INSTALMENT) THEN NULL
              ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS dd
  FROM installment_payments WHERE SK_ID_CURR IS NOT NULL),
g AS (
  SELECT SK_ID_CURR,
         coalesce(avg(dd), 0.0) AS MEAN_DAYS_PAYMENT_DIFF,
         coalesce(max(dd), 0.0) AS MAX_DAYS_PAYMENT_DIFF,
         count(dd) FILTER (WHERE dd > 0) AS LATE_PAYMENTS,
         coalesce(avg(inst - pay), 0.0) AS MEAN_AMT_PAYMENT_DIFF,
         coalesce(max(inst - pay), 0.0) AS MAX_AMT_PAYMENT_DIFF,
         count(NUM_INSTALMENT_NUMBER) AS TOTAL_INSTALLMENTS,
         coalesce(avg(inst), 0.0) AS MEAN_AMT_INSTALMENT,
         coalesce(avg(pay), 0.0) AS MEAN_AMT_PAYMENT
  FROM i GROUP BY SK_ID_CURR)
SELECT *, CASE WHEN TOTAL_INSTALLMENTS = 0 THEN 0.0 ELSE LATE_PAYMENTS / TOTAL_INSTALLMENTS END AS LATE_PAYMENT_RATIO
FROM g))
  UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
  UNION ALL
  SELECT * FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM (WITH g AS (
  SELECT SK_ID_CURR,
         coalesce(avg(SK_DPD), 0.0) AS MEAN_SK_DPD,
         CAST(coalesce(max(SK_DPD), 0) AS BIGINT) AS MAX_SK_DPD,
         coalesce(avg(SK_DPD_DEF), 0.0) AS MEAN_SK_DPD_DEF,
         CAST(coalesce(max(SK_DPD_DEF), 0) AS BIGINT) AS MAX_SK_DPD_DEF,
         count(SK_DPD) FILTER (WHERE SK_DPD > 0) AS MONTHS_OVERDUE,
         count(SK_ID_PREV) AS TOTAL_POS_RECORDS,
         count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Completed') AS COMPLETED_CONTRACTS,
         count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active') AS ACTIVE_CONTRACTS,
         coalesce(avg(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END), 0.0)
           AS MEAN_CNT_INSTALMENT_FUTURE
  FROM pos_cash_months WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT *, CASE WHEN TOTAL_POS_RECORDS = 0 THEN 0.0 ELSE MONTHS_OVERDUE / TOTAL_POS_RECORDS END AS OVERDUE_RATIO
FROM g))
  UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
  UNION ALL
  SELECT * FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM (WITH c AS (
  SELECT SK_ID_CURR, SK_ID_PREV, SK_DPD, SK_DPD_DEF,
         CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS bal,
         CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END AS lim,
         CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END AS paid,
         CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END AS drawn
  FROM card_months WHERE SK_ID_CURR IS NOT NULL),
g AS (
  SELECT SK_ID_CURR,
         coalesce(avg(bal), 0.0) AS MEAN_AMT_BALANCE,
         coalesce(max(bal), 0.0) AS MAX_AMT_BALANCE,
         coalesce(avg(lim), 0.0) AS MEAN_CREDIT_LIMIT,
         coalesce(avg(CASE WHEN lim = 0 THEN 0.0 WHEN lim IS NULL OR bal IS NULL THEN NULL ELSE bal / lim END), 0.0)
           AS MEAN_UTILIZATION_RATIO,
         coalesce(avg(SK_DPD), 0.0) AS MEAN_SK_DPD_CC,
         CAST(coalesce(max(SK_DPD), 0) AS BIGINT) AS MAX_SK_DPD_CC,
         coalesce(avg(SK_DPD_DEF), 0.0) AS MEAN_SK_DPD_DEF_CC,
         CAST(coalesce(max(SK_DPD_DEF), 0) AS BIGINT) AS MAX_SK_DPD_DEF_CC,
         count(SK_DPD) FILTER (WHERE SK_DPD > 0) AS MONTHS_OVERDUE_CC,
         coalesce(avg(paid), 0.0) AS MEAN_PAYMENT_TOTAL_CURRENT,
         coalesce(avg(drawn), 0.0) AS MEAN_DRAWINGS_CURRENT,
         count(SK_ID_PREV) AS TOTAL_CC_RECORDS
  FROM c GROUP BY SK_ID_CURR)
SELECT *, CASE WHEN TOTAL_CC_RECORDS = 0 THEN 0.0 ELSE MONTHS_OVERDUE_CC / TOTAL_CC_RECORDS END AS OVERDUE_RATIO_CC
FROM g))
  UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
names(feature) AS (VALUES ('TOTAL_CREDITS'), ('ACTIVE_CREDITS'), ('CLOSED_CREDITS'), ('TOTAL_DAYS_OVERDUE'), ('MAX_DAYS_OVERDUE'), ('TOTAL_OVERDUE_AMT'), ('TOTAL_CREDIT_SUM'), ('TOTAL_DEBT_SUM'), ('DEBT_TO_CREDIT_RATIO'), ('TOTAL_PREV_APPS'), ('APPROVED_APPS'), ('REFUSED_APPS'), ('CANCELLED_APPS'), ('UNUSED_APPS'), ('MEAN_AMT_APPLICATION'), ('MAX_AMT_APPLICATION'), ('MEAN_AMT_CREDIT'), ('MAX_AMT_CREDIT'), ('MEAN_CREDIT_APP_RATIO'), ('RECENT_APPLICATION_DAYS'), ('MEAN_CNT_PAYMENT'), ('MEAN_DAYS_PAYMENT_DIFF'), ('MAX_DAYS_PAYMENT_DIFF'), ('LATE_PAYMENTS'), ('MEAN_AMT_PAYMENT_DIFF'), ('MAX_AMT_PAYMENT_DIFF'), ('TOTAL_INSTALLMENTS'), ('MEAN_AMT_INSTALMENT'), ('MEAN_AMT_PAYMENT'), ('LATE_PAYMENT_RATIO'), ('MEAN_SK_DPD'), ('MAX_SK_DPD'), ('MEAN_SK_DPD_DEF'), ('MAX_SK_DPD_DEF'), ('MONTHS_OVERDUE'), ('TOTAL_POS_RECORDS'), ('COMPLETED_CONTRACTS'), ('ACTIVE_CONTRACTS'), ('MEAN_CNT_INSTALMENT_FUTURE'), ('OVERDUE_RATIO'), ('MEAN_AMT_BALANCE'), ('MAX_AMT_BALANCE'), ('MEAN_CREDIT_LIMIT'), ('MEAN_UTILIZATION_RATIO'), ('MEAN_SK_DPD_CC'), ('MAX_SK_DPD_CC'), ('MEAN_SK_DPD_DEF_CC'), ('MAX_SK_DPD_DEF_CC'), ('MONTHS_OVERDUE_CC'), ('MEAN_PAYMENT_TOTAL_CURRENT'), ('MEAN_DRAWINGS_CURRENT'), ('TOTAL_CC_RECORDS'), ('OVERDUE_RATIO_CC')),
history AS (SELECT k.SK_ID_CURR, n.feature, coalesce(h.value, 0.0) AS value
            FROM keys k CROSS JOIN names n
            LEFT JOIN hist h ON h.SK_ID_CURR = k.SK_ID_CURR AND h.feature = n.feature),
allf AS (SELECT SK_ID_CURR, feature, value FROM pre
         UNION ALL SELECT * FROM ratios
         UNION ALL SELECT * FROM history)
SELECT k.SK_ID_CURR, k.TARGET, allf.feature, allf.value FROM allf JOIN keys k USING (SK_ID_CURR)),
manifest AS (WITH pre AS (WITH src AS (SELECT * FROM applicants WHERE SK_ID_CURR IN (
  SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) = 1)
  AND TARGET IN (0, 1)),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM src) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))),
kept AS (SELECT col FROM cells GROUP BY col HAVING avg(CASE WHEN v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1.0 ELSE 0.0 END) <= 0.60),
a AS (SELECT SK_ID_CURR,
            TARGET,
            CASE WHEN NAME_CONTRACT_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_CONTRACT_TYPE END AS NAME_CONTRACT_TYPE,
            CASE WHEN CODE_GENDER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CODE_GENDER END AS CODE_GENDER,
            CASE WHEN FLAG_OWN_CAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FLAG_OWN_CAR END AS FLAG_OWN_CAR,
            CASE WHEN FLAG_OWN_REALTY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FLAG_OWN_REALTY END AS FLAG_OWN_REALTY,
            CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN,
            CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
            CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
            CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
            CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
            CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE,
            CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH,
            CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED,
            CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION,
            CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH,
            CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE,
            CAST(FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL,
            CAST(FLAG_EMP_PHONE AS DOUBLE) AS FLAG_EMP_PHONE,
            CAST(FLAG_WORK_PHONE AS DOUBLE) AS FLAG_WORK_PHONE,
            CAST(FLAG_PHONE AS DOUBLE) AS FLAG_PHONE,
            CAST(FLAG_EMAIL AS DOUBLE) AS FLAG_EMAIL,
            CASE WHEN OCCUPATION_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE OCCUPATION_TYPE END AS OCCUPATION_TYPE,
            CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS,
            CAST(REGION_RATING_CLIENT AS DOUBLE) AS REGION_RATING_CLIENT,
            CASE WHEN WEEKDAY_APPR_PROCESS_START IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE WEEKDAY_APPR_PROCESS_START END AS WEEKDAY_APPR_PROCESS_START,
            CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS HOUR_APPR_PROCESS_START,
            CASE WHEN ORGANIZATION_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ORGANIZATION_TYPE END AS ORGANIZATION_TYPE,
            CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1,
            CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
            CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3,
            CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG,
            CASE WHEN isnan(YEARS_BUILD_AVG) THEN NULL ELSE YEARS_BUILD_AVG END AS YEARS_BUILD_AVG,
            CASE WHEN isnan(COMMONAREA_AVG) THEN NULL ELSE COMMONAREA_AVG END AS COMMONAREA_AVG,
            CASE WHEN isnan(FLOORSMIN_AVG) THEN NULL ELSE FLOORSMIN_AVG END AS FLOORSMIN_AVG,
            CASE WHEN isnan(LANDAREA_AVG) THEN NULL ELSE LANDAREA_AVG END AS LANDAREA_AVG,
            CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS TOTALAREA_MODE,
            CASE WHEN EMERGENCYSTATE_MODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE EMERGENCYSTATE_MODE END AS EMERGENCYSTATE_MODE,
            CASE WHEN HOUSETYPE_MODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE HOUSETYPE_MODE END AS HOUSETYPE_MODE,
            CASE WHEN WALLSMATERIAL_MODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE WALLSMATERIAL_MODE END AS WALLSMATERIAL_MODE,
            CASE WHEN NAME_TYPE_SUITE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_TYPE_SUITE END AS NAME_TYPE_SUITE,
            CASE WHEN NAME_INCOME_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_INCOME_TYPE END AS NAME_INCOME_TYPE,
            CASE WHEN NAME_EDUCATION_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_EDUCATION_TYPE END AS NAME_EDUCATION_TYPE,
            CASE WHEN NAME_FAMILY_STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_FAMILY_STATUS END AS NAME_FAMILY_STATUS,
            CASE WHEN NAME_HOUSING_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_HOUSING_TYPE END AS NAME_HOUSING_TYPE,
            CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS OBS_30_CNT_SOCIAL_CIRCLE,
            CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END AS DEF_30_CNT_SOCIAL_CIRCLE,
            CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE,
            CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3,
            CAST(FLAG_DOCUMENT_6 AS DOUBLE) AS FLAG_DOCUMENT_6,
            CAST(FLAG_DOCUMENT_8 AS DOUBLE) AS FLAG_DOCUMENT_8,
            CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR
  FROM src),
med AS (SELECT median(CNT_CHILDREN) AS CNT_CHILDREN,
              median(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL,
              median(AMT_CREDIT) AS AMT_CREDIT,
              median(AMT_ANNUITY) AS AMT_ANNUITY,
              median(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE,
              median(REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE,
              median(DAYS_BIRTH) AS DAYS_BIRTH,
              median(DAYS_EMPLOYED) AS DAYS_EMPLOYED,
              median(DAYS_REGISTRATION) AS DAYS_REGISTRATION,
              median(DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH,
              median(OWN_CAR_AGE) AS OWN_CAR_AGE,
              median(FLAG_MOBIL) AS FLAG_MOBIL,
              median(FLAG_EMP_PHONE) AS FLAG_EMP_PHONE,
              median(FLAG_WORK_PHONE) AS FLAG_WORK_PHONE,
              median(FLAG_PHONE) AS FLAG_PHONE,
              median(FLAG_EMAIL) AS FLAG_EMAIL,
              median(CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS,
              median(REGION_RATING_CLIENT) AS REGION_RATING_CLIENT,
              median(HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START,
              median(EXT_SOURCE_1) AS EXT_SOURCE_1,
              median(EXT_SOURCE_2) AS EXT_SOURCE_2,
              median(EXT_SOURCE_3) AS EXT_SOURCE_3,
              median(APARTMENTS_AVG) AS APARTMENTS_AVG,
              median(YEARS_BUILD_AVG) AS YEARS_BUILD_AVG,
              median(COMMONAREA_AVG) AS COMMONAREA_AVG,
              median(FLOORSMIN_AVG) AS FLOORSMIN_AVG,
              median(LANDAREA_AVG) AS LANDAREA_AVG,
              median(TOTALAREA_MODE) AS TOTALAREA_MODE,
              median(OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
              median(DEF_30_CNT_SOCIAL_CIRCLE) AS DEF_30_CNT_SOCIAL_CIRCLE,
              median(DAYS_LAST_PHONE_CHANGE) AS DAYS_LAST_PHONE_CHANGE,
              median(FLAG_DOCUMENT_3) AS FLAG_DOCUMENT_3,
              median(FLAG_DOCUMENT_6) AS FLAG_DOCUMENT_6,
              median(FLAG_DOCUMENT_8) AS FLAG_DOCUMENT_8,
              median(AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR
  FROM a),
mode AS (SELECT (SELECT NAME_CONTRACT_TYPE FROM a WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE ORDER BY count(*) DESC, NAME_CONTRACT_TYPE LIMIT 1) AS NAME_CONTRACT_TYPE,
               (SELECT CODE_GENDER FROM a WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER ORDER BY count(*) DESC, CODE_GENDER LIMIT 1) AS CODE_GENDER,
               (SELECT FLAG_OWN_CAR FROM a WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR ORDER BY count(*) DESC, FLAG_OWN_CAR LIMIT 1) AS FLAG_OWN_CAR,
               (SELECT FLAG_OWN_REALTY FROM a WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY ORDER BY count(*) DESC, FLAG_OWN_REALTY LIMIT 1) AS FLAG_OWN_REALTY,
               (SELECT OCCUPATION_TYPE FROM a WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE ORDER BY count(*) DESC, OCCUPATION_TYPE LIMIT 1) AS OCCUPATION_TYPE,
               (SELECT WEEKDAY_APPR_PROCESS_START FROM a WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START ORDER BY count(*) DESC, WEEKDAY_APPR_PROCESS_START LIMIT 1) AS WEEKDAY_APPR_PROCESS_START,
               (SELECT ORGANIZATION_TYPE FROM a WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE ORDER BY count(*) DESC, ORGANIZATION_TYPE LIMIT 1) AS ORGANIZATION_TYPE,
               (SELECT EMERGENCYSTATE_MODE FROM a WHERE EMERGENCYSTATE_MODE IS NOT NULL GROUP BY EMERGENCYSTATE_MODE ORDER BY count(*) DESC, EMERGENCYSTATE_MODE LIMIT 1) AS EMERGENCYSTATE_MODE,
               (SELECT HOUSETYPE_MODE FROM a WHERE HOUSETYPE_MODE IS NOT NULL GROUP BY HOUSETYPE_MODE ORDER BY count(*) DESC, HOUSETYPE_MODE LIMIT 1) AS HOUSETYPE_MODE,
               (SELECT WALLSMATERIAL_MODE FROM a WHERE WALLSMATERIAL_MODE IS NOT NULL GROUP BY WALLSMATERIAL_MODE ORDER BY count(*) DESC, WALLSMATERIAL_MODE LIMIT 1) AS WALLSMATERIAL_MODE,
               (SELECT NAME_TYPE_SUITE FROM a WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE ORDER BY count(*) DESC, NAME_TYPE_SUITE LIMIT 1) AS NAME_TYPE_SUITE,
               (SELECT NAME_INCOME_TYPE FROM a WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY NAME_INCOME_TYPE ORDER BY count(*) DESC, NAME_INCOME_TYPE LIMIT 1) AS NAME_INCOME_TYPE,
               (SELECT NAME_EDUCATION_TYPE FROM a WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE ORDER BY count(*) DESC, NAME_EDUCATION_TYPE LIMIT 1) AS NAME_EDUCATION_TYPE,
               (SELECT NAME_FAMILY_STATUS FROM a WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY NAME_FAMILY_STATUS ORDER BY count(*) DESC, NAME_FAMILY_STATUS LIMIT 1) AS NAME_FAMILY_STATUS,
               (SELECT NAME_HOUSING_TYPE FROM a WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY NAME_HOUSING_TYPE ORDER BY count(*) DESC, NAME_HOUSING_TYPE LIMIT 1) AS NAME_HOUSING_TYPE),
f AS (SELECT a.SK_ID_CURR,
         coalesce(a.CNT_CHILDREN, med.CNT_CHILDREN) AS CNT_CHILDREN,
         coalesce(a.AMT_INCOME_TOTAL, med.AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL,
         coalesce(a.AMT_CREDIT, med.AMT_CREDIT) AS AMT_CREDIT,
         coalesce(a.AMT_ANNUITY, med.AMT_ANNUITY) AS AMT_ANNUITY,
         coalesce(a.AMT_GOODS_PRICE, med.AMT_GOODS_PRICE) AS AMT_GOODS_PRICE,
         coalesce(a.REGION_POPULATION_RELATIVE, med.REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE,
         coalesce(a.DAYS_BIRTH, med.DAYS_BIRTH) AS DAYS_BIRTH,
         coalesce(a.DAYS_EMPLOYED, med.DAYS_EMPLOYED) AS DAYS_EMPLOYED,
         coalesce(a.DAYS_REGISTRATION, med.DAYS_REGISTRATION) AS DAYS_REGISTRATION,
         coalesce(a.DAYS_ID_PUBLISH, med.DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH,
         coalesce(a.OWN_CAR_AGE, med.OWN_CAR_AGE) AS OWN_CAR_AGE,
         coalesce(a.FLAG_MOBIL, med.FLAG_MOBIL) AS FLAG_MOBIL,
         coalesce(a.FLAG_EMP_PHONE, med.FLAG_EMP_PHONE) AS FLAG_EMP_PHONE,
         coalesce(a.FLAG_WORK_PHONE, med.FLAG_WORK_PHONE) AS FLAG_WORK_PHONE,
         coalesce(a.FLAG_PHONE, med.FLAG_PHONE) AS FLAG_PHONE,
         coalesce(a.FLAG_EMAIL, med.FLAG_EMAIL) AS FLAG_EMAIL,
         coalesce(a.CNT_FAM_MEMBERS, med.CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS,
         coalesce(a.REGION_RATING_CLIENT, med.REGION_RATING_CLIENT) AS REGION_RATING_CLIENT,
         coalesce(a.HOUR_APPR_PROCESS_START, med.HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START,
         coalesce(a.EXT_SOURCE_1, med.EXT_SOURCE_1) AS EXT_SOURCE_1,
         coalesce(a.EXT_SOURCE_2, med.EXT_SOURCE_2) AS EXT_SOURCE_2,
         coalesce(a.EXT_SOURCE_3, med.EXT_SOURCE_3) AS EXT_SOURCE_3,
         coalesce(a.APARTMENTS_AVG, med.APARTMENTS_AVG) AS APARTMENTS_AVG,
         coalesce(a.YEARS_BUILD_AVG, med.YEARS_BUILD_AVG) AS YEARS_BUILD_AVG,
         coalesce(a.COMMONAREA_AVG, med.COMMONAREA_AVG) AS COMMONAREA_AVG,
         coalesce(a.FLOORSMIN_AVG, med.FLOORSMIN_AVG) AS FLOORSMIN_AVG,
         coalesce(a.LANDAREA_AVG, med.LANDAREA_AVG) AS LANDAREA_AVG,
         coalesce(a.TOTALAREA_MODE, med.TOTALAREA_MODE) AS TOTALAREA_MODE,
         coalesce(a.OBS_30_CNT_SOCIAL_CIRCLE, med.OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
         coalesce(a.DEF_30_CNT_SOCIAL_CIRCLE, med.DEF_30_CNT_SOCIAL_CIRCLE) AS DEF_30_CNT_SOCIAL_CIRCLE,
         coalesce(a.DAYS_LAST_PHONE_CHANGE, med.DAYS_LAST_PHONE_CHANGE) AS DAYS_LAST_PHONE_CHANGE,
         coalesce(a.FLAG_DOCUMENT_3, med.FLAG_DOCUMENT_3) AS FLAG_DOCUMENT_3,
         coalesce(a.FLAG_DOCUMENT_6, med.FLAG_DOCUMENT_6) AS FLAG_DOCUMENT_6,
         coalesce(a.FLAG_DOCUMENT_8, med.FLAG_DOCUMENT_8) AS FLAG_DOCUMENT_8,
         coalesce(a.AMT_REQ_CREDIT_BUREAU_YEAR, med.AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR,
         coalesce(a.NAME_CONTRACT_TYPE, mode.NAME_CONTRACT_TYPE) AS NAME_CONTRACT_TYPE,
         coalesce(a.CODE_GENDER, mode.CODE_GENDER) AS CODE_GENDER,
         coalesce(a.FLAG_OWN_CAR, mode.FLAG_OWN_CAR) AS FLAG_OWN_CAR,
         coalesce(a.FLAG_OWN_REALTY, mode.FLAG_OWN_REALTY) AS FLAG_OWN_REALTY,
         coalesce(a.OCCUPATION_TYPE, mode.OCCUPATION_TYPE) AS OCCUPATION_TYPE,
         coalesce(a.WEEKDAY_APPR_PROCESS_START, mode.WEEKDAY_APPR_PROCESS_START) AS WEEKDAY_APPR_PROCESS_START,
         coalesce(a.ORGANIZATION_TYPE, mode.ORGANIZATION_TYPE) AS ORGANIZATION_TYPE,
         coalesce(a.EMERGENCYSTATE_MODE, mode.EMERGENCYSTATE_MODE) AS EMERGENCYSTATE_MODE,
         coalesce(a.HOUSETYPE_MODE, mode.HOUSETYPE_MODE) AS HOUSETYPE_MODE,
         coalesce(a.WALLSMATERIAL_MODE, mode.WALLSMATERIAL_MODE) AS WALLSMATERIAL_MODE,
         coalesce(a.NAME_TYPE_SUITE, mode.NAME_TYPE_SUITE) AS NAME_TYPE_SUITE,
         coalesce(a.NAME_INCOME_TYPE, mode.NAME_INCOME_TYPE) AS NAME_INCOME_TYPE,
         coalesce(a.NAME_EDUCATION_TYPE, mode.NAME_EDUCATION_TYPE) AS NAME_EDUCATION_TYPE,
         coalesce(a.NAME_FAMILY_STATUS, mode.NAME_FAMILY_STATUS) AS NAME_FAMILY_STATUS,
         coalesce(a.NAME_HOUSING_TYPE, mode.NAME_HOUSING_TYPE) AS NAME_HOUSING_TYPE
  FROM a, med, mode),
caps AS (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.99) AS AMT_INCOME_TOTAL, quantile_cont(AMT_CREDIT, 0.99) AS AMT_CREDIT, quantile_cont(AMT_ANNUITY, 0.99) AS AMT_ANNUITY FROM f),
emp AS (SELECT median(DAYS_EMPLOYED) AS m FROM f WHERE DAYS_EMPLOYED <> 365243),
num AS (
  SELECT f.SK_ID_CURR, 'CNT_CHILDREN' AS src, 'CNT_CHILDREN' AS feature, CAST(f.CNT_CHILDREN AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_INCOME_TOTAL' AS src, 'AMT_INCOME_TOTAL' AS feature, CAST(CASE WHEN f.AMT_INCOME_TOTAL > caps.AMT_INCOME_TOTAL THEN caps.AMT_INCOME_TOTAL ELSE f.AMT_INCOME_TOTAL END AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_CREDIT' AS src, 'AMT_CREDIT' AS feature, CAST(CASE WHEN f.AMT_CREDIT > caps.AMT_CREDIT THEN caps.AMT_CREDIT ELSE f.AMT_CREDIT END AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_ANNUITY' AS src, 'AMT_ANNUITY' AS feature, CAST(CASE WHEN f.AMT_ANNUITY > caps.AMT_ANNUITY THEN caps.AMT_ANNUITY ELSE f.AMT_ANNUITY END AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_GOODS_PRICE' AS src, 'AMT_GOODS_PRICE' AS feature, CAST(f.AMT_GOODS_PRICE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'REGION_POPULATION_RELATIVE' AS src, 'REGION_POPULATION_RELATIVE' AS feature, CAST(f.REGION_POPULATION_RELATIVE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_BIRTH' AS src, 'DAYS_BIRTH' AS feature, CAST(f.DAYS_BIRTH AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_EMPLOYED' AS src, 'DAYS_EMPLOYED' AS feature, CAST(CASE WHEN f.DAYS_EMPLOYED = 365243 THEN emp.m ELSE f.DAYS_EMPLOYED END AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_REGISTRATION' AS src, 'DAYS_REGISTRATION' AS feature, CAST(f.DAYS_REGISTRATION AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_ID_PUBLISH' AS src, 'DAYS_ID_PUBLISH' AS feature, CAST(f.DAYS_ID_PUBLISH AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'OWN_CAR_AGE' AS src, 'OWN_CAR_AGE' AS feature, CAST(f.OWN_CAR_AGE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_MOBIL' AS src, 'FLAG_MOBIL' AS feature, CAST(f.FLAG_MOBIL AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_EMP_PHONE' AS src, 'FLAG_EMP_PHONE' AS feature, CAST(f.FLAG_EMP_PHONE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_WORK_PHONE' AS src, 'FLAG_WORK_PHONE' AS feature, CAST(f.FLAG_WORK_PHONE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_PHONE' AS src, 'FLAG_PHONE' AS feature, CAST(f.FLAG_PHONE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_EMAIL' AS src, 'FLAG_EMAIL' AS feature, CAST(f.FLAG_EMAIL AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'CNT_FAM_MEMBERS' AS src, 'CNT_FAM_MEMBERS' AS feature, CAST(f.CNT_FAM_MEMBERS AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'REGION_RATING_CLIENT' AS src, 'REGION_RATING_CLIENT' AS feature, CAST(f.REGION_RATING_CLIENT AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'HOUR_APPR_PROCESS_START' AS src, 'HOUR_APPR_PROCESS_START' AS feature, CAST(f.HOUR_APPR_PROCESS_START AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'EXT_SOURCE_1' AS src, 'EXT_SOURCE_1' AS feature, CAST(f.EXT_SOURCE_1 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'EXT_SOURCE_2' AS src, 'EXT_SOURCE_2' AS feature, CAST(f.EXT_SOURCE_2 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'EXT_SOURCE_3' AS src, 'EXT_SOURCE_3' AS feature, CAST(f.EXT_SOURCE_3 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'APARTMENTS_AVG' AS src, 'APARTMENTS_AVG' AS feature, CAST(f.APARTMENTS_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'YEARS_BUILD_AVG' AS src, 'YEARS_BUILD_AVG' AS feature, CAST(f.YEARS_BUILD_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'COMMONAREA_AVG' AS src, 'COMMONAREA_AVG' AS feature, CAST(f.COMMONAREA_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLOORSMIN_AVG' AS src, 'FLOORSMIN_AVG' AS feature, CAST(f.FLOORSMIN_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'LANDAREA_AVG' AS src, 'LANDAREA_AVG' AS feature, CAST(f.LANDAREA_AVG AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'TOTALAREA_MODE' AS src, 'TOTALAREA_MODE' AS feature, CAST(f.TOTALAREA_MODE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'OBS_30_CNT_SOCIAL_CIRCLE' AS src, 'OBS_30_CNT_SOCIAL_CIRCLE' AS feature, CAST(f.OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DEF_30_CNT_SOCIAL_CIRCLE' AS src, 'DEF_30_CNT_SOCIAL_CIRCLE' AS feature, CAST(f.DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'DAYS_LAST_PHONE_CHANGE' AS src, 'DAYS_LAST_PHONE_CHANGE' AS feature, CAST(f.DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_DOCUMENT_3' AS src, 'FLAG_DOCUMENT_3' AS feature, CAST(f.FLAG_DOCUMENT_3 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_DOCUMENT_6' AS src, 'FLAG_DOCUMENT_6' AS feature, CAST(f.FLAG_DOCUMENT_6 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_DOCUMENT_8' AS src, 'FLAG_DOCUMENT_8' AS feature, CAST(f.FLAG_DOCUMENT_8 AS DOUBLE) AS value FROM f, caps, emp
  UNION ALL SELECT f.SK_ID_CURR, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS src, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS feature, CAST(f.AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS value FROM f, caps, emp),
lab AS (
  SELECT f.SK_ID_CURR, 'NAME_CONTRACT_TYPE' AS src, 'NAME_CONTRACT_TYPE' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT NAME_CONTRACT_TYPE AS v FROM f)) l ON f.NAME_CONTRACT_TYPE = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'CODE_GENDER' AS src, 'CODE_GENDER' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT CODE_GENDER AS v FROM f)) l ON f.CODE_GENDER = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_OWN_CAR' AS src, 'FLAG_OWN_CAR' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT FLAG_OWN_CAR AS v FROM f)) l ON f.FLAG_OWN_CAR = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'FLAG_OWN_REALTY' AS src, 'FLAG_OWN_REALTY' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT FLAG_OWN_REALTY AS v FROM f)) l ON f.FLAG_OWN_REALTY = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'EMERGENCYSTATE_MODE' AS src, 'EMERGENCYSTATE_MODE' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT EMERGENCYSTATE_MODE AS v FROM f)) l ON f.EMERGENCYSTATE_MODE = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'OCCUPATION_TYPE' AS src, 'OCCUPATION_TYPE' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT OCCUPATION_TYPE AS v FROM f)) l ON f.OCCUPATION_TYPE = l.v
  UNION ALL SELECT f.SK_ID_CURR, 'ORGANIZATION_TYPE' AS src, 'ORGANIZATION_TYPE' AS feature, CAST(l.code AS DOUBLE) AS value FROM f JOIN (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT ORGANIZATION_TYPE AS v FROM f)) l ON f.ORGANIZATION_TYPE = l.v),
derived AS (
  SELECT SK_ID_CURR, 'DAYS_BIRTH' AS src, 'age' AS feature, abs(DAYS_BIRTH) / 365.0 AS value FROM f
  UNION ALL SELECT SK_ID_CURR, 'DAYS_EMPLOYED', 'DAYS_EMPLOYED_ANOMALY',
         CASE WHEN DAYS_EMPLOYED = 365243 THEN 1.0 ELSE 0.0 END FROM f
  UNION ALL SELECT SK_ID_CURR, 'DAYS_EMPLOYED', 'EMPLOYED_YEARS',
         abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN emp.m ELSE DAYS_EMPLOYED END) / 365.0 FROM f, emp),
dummies AS (
  SELECT f.SK_ID_CURR, 'NAME_TYPE_SUITE' AS src, 'NAME_TYPE_SUITE_' || l.v AS feature, CASE WHEN f.NAME_TYPE_SUITE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_TYPE_SUITE AS v FROM f WHERE NAME_TYPE_SUITE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'NAME_INCOME_TYPE' AS src, 'NAME_INCOME_TYPE_' || l.v AS feature, CASE WHEN f.NAME_INCOME_TYPE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_INCOME_TYPE AS v FROM f WHERE NAME_INCOME_TYPE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'NAME_EDUCATION_TYPE' AS src, 'NAME_EDUCATION_TYPE_' || l.v AS feature, CASE WHEN f.NAME_EDUCATION_TYPE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_EDUCATION_TYPE AS v FROM f WHERE NAME_EDUCATION_TYPE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'NAME_FAMILY_STATUS' AS src, 'NAME_FAMILY_STATUS_' || l.v AS feature, CASE WHEN f.NAME_FAMILY_STATUS = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_FAMILY_STATUS AS v FROM f WHERE NAME_FAMILY_STATUS IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'NAME_HOUSING_TYPE' AS src, 'NAME_HOUSING_TYPE_' || l.v AS feature, CASE WHEN f.NAME_HOUSING_TYPE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT NAME_HOUSING_TYPE AS v FROM f WHERE NAME_HOUSING_TYPE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'WEEKDAY_APPR_PROCESS_START' AS src, 'WEEKDAY_APPR_PROCESS_START_' || l.v AS feature, CASE WHEN f.WEEKDAY_APPR_PROCESS_START = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT WEEKDAY_APPR_PROCESS_START AS v FROM f WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'HOUSETYPE_MODE' AS src, 'HOUSETYPE_MODE_' || l.v AS feature, CASE WHEN f.HOUSETYPE_MODE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT HOUSETYPE_MODE AS v FROM f WHERE HOUSETYPE_MODE IS NOT NULL)) WHERE r > 1) l
  UNION ALL SELECT f.SK_ID_CURR, 'WALLSMATERIAL_MODE' AS src, 'WALLSMATERIAL_MODE_' || l.v AS feature, CASE WHEN f.WALLSMATERIAL_MODE = l.v THEN 1.0 ELSE 0.0 END AS value FROM f, (SELECT v FROM (SELECT v, dense_rank() OVER (ORDER BY v) AS r FROM (SELECT DISTINCT WALLSMATERIAL_MODE AS v FROM f WHERE WALLSMATERIAL_MODE IS NOT NULL)) WHERE r > 1) l),
allf AS (SELECT * FROM num WHERE src NOT IN ('NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'EMERGENCYSTATE_MODE', 'OCCUPATION_TYPE', 'ORGANIZATION_TYPE', 'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE', 'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'HOUSETYPE_MODE', 'WALLSMATERIAL_MODE')
         UNION ALL SELECT * FROM lab UNION ALL SELECT * FROM derived UNION ALL SELECT * FROM dummies)
SELECT SK_ID_CURR, feature, value FROM allf WHERE src IN (SELECT col FROM kept)),
f AS (SELECT DISTINCT feature FROM pre),
cols AS (SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'applicants'),
derived(feature, k) AS (VALUES ('age', 0), ('DAYS_EMPLOYED_ANOMALY', 1), ('EMPLOYED_YEARS', 2)),
onehot(col, k) AS (VALUES ('NAME_TYPE_SUITE', 0), ('NAME_INCOME_TYPE', 1), ('NAME_EDUCATION_TYPE', 2), ('NAME_FAMILY_STATUS', 3), ('NAME_HOUSING_TYPE', 4), ('WEEKDAY_APPR_PROCESS_START', 5), ('HOUSETYPE_MODE', 6), ('WALLSMATERIAL_MODE', 7)),
tail(feature, k) AS (VALUES ('CREDIT_INCOME_RATIO', 0), ('ANNUITY_INCOME_RATIO', 1), ('CREDIT_TERM', 2), ('DAYS_EMPLOYED_RATIO', 3), ('AGE_INCOME_RATIO', 4), ('TOTAL_CREDITS', 5), ('ACTIVE_CREDITS', 6), ('CLOSED_CREDITS', 7), ('TOTAL_DAYS_OVERDUE', 8), ('MAX_DAYS_OVERDUE', 9), ('TOTAL_OVERDUE_AMT', 10), ('TOTAL_CREDIT_SUM', 11), ('TOTAL_DEBT_SUM', 12), ('DEBT_TO_CREDIT_RATIO', 13), ('TOTAL_PREV_APPS', 14), ('APPROVED_APPS', 15), ('REFUSED_APPS', 16), ('CANCELLED_APPS', 17), ('UNUSED_APPS', 18), ('MEAN_AMT_APPLICATION', 19), ('MAX_AMT_APPLICATION', 20), ('MEAN_AMT_CREDIT', 21), ('MAX_AMT_CREDIT', 22), ('MEAN_CREDIT_APP_RATIO', 23), ('RECENT_APPLICATION_DAYS', 24), ('MEAN_CNT_PAYMENT', 25), ('MEAN_DAYS_PAYMENT_DIFF', 26), ('MAX_DAYS_PAYMENT_DIFF', 27), ('LATE_PAYMENTS', 28), ('MEAN_AMT_PAYMENT_DIFF', 29), ('MAX_AMT_PAYMENT_DIFF', 30), ('TOTAL_INSTALLMENTS', 31), ('MEAN_AMT_INSTALMENT', 32), ('MEAN_AMT_PAYMENT', 33), ('LATE_PAYMENT_RATIO', 34), ('MEAN_SK_DPD', 35), ('MAX_SK_DPD', 36), ('MEAN_SK_DPD_DEF', 37), ('MAX_SK_DPD_DEF', 38), ('MONTHS_OVERDUE', 39), ('TOTAL_POS_RECORDS', 40), ('COMPLETED_CONTRACTS', 41), ('ACTIVE_CONTRACTS', 42), ('MEAN_CNT_INSTALMENT_FUTURE', 43), ('OVERDUE_RATIO', 44), ('MEAN_AMT_BALANCE', 45), ('MAX_AMT_BALANCE', 46), ('MEAN_CREDIT_LIMIT', 47), ('MEAN_UTILIZATION_RATIO', 48), ('MEAN_SK_DPD_CC', 49), ('MAX_SK_DPD_CC', 50), ('MEAN_SK_DPD_DEF_CC', 51), ('MAX_SK_DPD_DEF_CC', 52), ('MONTHS_OVERDUE_CC', 53), ('MEAN_PAYMENT_TOTAL_CURRENT', 54), ('MEAN_DRAWINGS_CURRENT', 55), ('TOTAL_CC_RECORDS', 56), ('OVERDUE_RATIO_CC', 57)),
ranked AS (
  SELECT f.feature,
         CASE WHEN d.k IS NOT NULL THEN 1 WHEN o.k IS NOT NULL THEN 2 ELSE 0 END AS grp,
         coalesce(d.k, o.k, c.ordinal_position) AS k1,
         CASE WHEN o.k IS NOT NULL THEN substr(f.feature, length(o.col) + 2) END AS level
  FROM f
  LEFT JOIN derived d ON d.feature = f.feature
  LEFT JOIN onehot o ON d.k IS NULL AND f.feature LIKE o.col || '\_%' ESCAPE '\'
  LEFT JOIN cols c ON c.column_name = f.feature
  UNION ALL
  SELECT feature, 3, k, NULL FROM tail)
SELECT CAST(row_number() OVER (ORDER BY grp, k1, level) - 1 AS BIGINT) AS position, feature FROM ranked)
SELECT r.SK_ID_CURR, list(coalesce(r.value, 0.0) ORDER BY m.position) AS features, any_value(r.TARGET) AS label
FROM rows r JOIN manifest m ON m.feature = r.feature
GROUP BY r.SK_ID_CURR
