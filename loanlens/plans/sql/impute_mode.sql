-- Text applicant columns with gaps filled by the most frequent value (smallest on a tie).
WITH a AS (SELECT SK_ID_CURR,
              TARGET,
              CASE WHEN NAME_CONTRACT_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_CONTRACT_TYPE END AS NAME_CONTRACT_TYPE,
              CASE WHEN CODE_GENDER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CODE_GENDER END AS CODE_GENDER,
              CASE WHEN FLAG_OWN_CAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FLAG_OWN_CAR END AS FLAG_OWN_CAR,
              CASE WHEN FLAG_OWN_REALTY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FLAG_OWN_REALTY END AS FLAG_OWN_REALTY,
              CNT_CHILDREN,
              CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
              CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
              CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
              CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
              CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE,
              DAYS_BIRTH,
              DAYS_EMPLOYED,
              CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION,
              DAYS_ID_PUBLISH,
              CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE,
              FLAG_MOBIL,
              FLAG_EMP_PHONE,
              FLAG_WORK_PHONE,
              FLAG_PHONE,
              FLAG_EMAIL,
              CASE WHEN OCCUPATION_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE OCCUPATION_TYPE END AS OCCUPATION_TYPE,
              CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS,
              REGION_RATING_CLIENT,
              CASE WHEN WEEKDAY_APPR_PROCESS_START IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE WEEKDAY_APPR_PROCESS_START END AS WEEKDAY_APPR_PROCESS_START,
              HOUR_APPR_PROCESS_START,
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
              FLAG_DOCUMENT_3,
              FLAG_DOCUMENT_6,
              FLAG_DOCUMENT_8,
              CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR
  FROM applicants),
m AS (SELECT (SELECT NAME_CONTRACT_TYPE FROM a WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE ORDER BY count(*) DESC, NAME_CONTRACT_TYPE LIMIT 1) AS NAME_CONTRACT_TYPE,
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
         (SELECT NAME_HOUSING_TYPE FROM a WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY NAME_HOUSING_TYPE ORDER BY count(*) DESC, NAME_HOUSING_TYPE LIMIT 1) AS NAME_HOUSING_TYPE)
SELECT a.SK_ID_CURR,
       a.TARGET,
       coalesce(a.NAME_CONTRACT_TYPE, m.NAME_CONTRACT_TYPE) AS NAME_CONTRACT_TYPE,
       coalesce(a.CODE_GENDER, m.CODE_GENDER) AS CODE_GENDER,
       coalesce(a.FLAG_OWN_CAR, m.FLAG_OWN_CAR) AS FLAG_OWN_CAR,
       coalesce(a.FLAG_OWN_REALTY, m.FLAG_OWN_REALTY) AS FLAG_OWN_REALTY,
       a.CNT_CHILDREN,
       a.AMT_INCOME_TOTAL,
       a.AMT_CREDIT,
       a.AMT_ANNUITY,
       a.AMT_GOODS_PRICE,
       a.REGION_POPULATION_RELATIVE,
       a.DAYS_BIRTH,
       a.DAYS_EMPLOYED,
       a.DAYS_REGISTRATION,
       a.DAYS_ID_PUBLISH,
       a.OWN_CAR_AGE,
       a.FLAG_MOBIL,
       a.FLAG_EMP_PHONE,
       a.FLAG_WORK_PHONE,
       a.FLAG_PHONE,
       a.FLAG_EMAIL,
       coalesce(a.OCCUPATION_TYPE, m.OCCUPATION_TYPE) AS OCCUPATION_TYPE,
       a.CNT_FAM_MEMBERS,
       a.REGION_RATING_CLIENT,
       coalesce(a.WEEKDAY_APPR_PROCESS_START, m.WEEKDAY_APPR_PROCESS_START) AS WEEKDAY_APPR_PROCESS_START,
       a.HOUR_APPR_PROCESS_START,
       coalesce(a.ORGANIZATION_TYPE, m.ORGANIZATION_TYPE) AS ORGANIZATION_TYPE,
       a.EXT_SOURCE_1,
       a.EXT_SOURCE_2,
       a.EXT_SOURCE_3,
       a.APARTMENTS_AVG,
       a.YEARS_BUILD_AVG,
       a.COMMONAREA_AVG,
       a.FLOORSMIN_AVG,
       a.LANDAREA_AVG,
       a.TOTALAREA_MODE,
       coalesce(a.EMERGENCYSTATE_MODE, m.EMERGENCYSTATE_MODE) AS EMERGENCYSTATE_MODE,
       coalesce(a.HOUSETYPE_MODE, m.HOUSETYPE_MODE) AS HOUSETYPE_MODE,
       coalesce(a.WALLSMATERIAL_MODE, m.WALLSMATERIAL_MODE) AS WALLSMATERIAL_MODE,
       coalesce(a.NAME_TYPE_SUITE, m.NAME_TYPE_SUITE) AS NAME_TYPE_SUITE,
       coalesce(a.NAME_INCOME_TYPE, m.NAME_INCOME_TYPE) AS NAME_INCOME_TYPE,
       coalesce(a.NAME_EDUCATION_TYPE, m.NAME_EDUCATION_TYPE) AS NAME_EDUCATION_TYPE,
       coalesce(a.NAME_FAMILY_STATUS, m.NAME_FAMILY_STATUS) AS NAME_FAMILY_STATUS,
       coalesce(a.NAME_HOUSING_TYPE, m.NAME_HOUSING_TYPE) AS NAME_HOUSING_TYPE,
       a.OBS_30_CNT_SOCIAL_CIRCLE,
       a.DEF_30_CNT_SOCIAL_CIRCLE,
       a.DAYS_LAST_PHONE_CHANGE,
       a.FLAG_DOCUMENT_3,
       a.FLAG_DOCUMENT_6,
       a.FLAG_DOCUMENT_8,
       a.AMT_REQ_CREDIT_BUREAU_YEAR
FROM a, m
