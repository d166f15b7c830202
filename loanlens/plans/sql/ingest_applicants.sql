-- Accepted applicant rows: non-null key seen once, TARGET 0 or 1; NaN and missing tokens as NULL.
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
k AS (SELECT SK_ID_CURR FROM a WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) = 1)
SELECT a.* FROM a JOIN k USING (SK_ID_CURR) WHERE a.TARGET IN (0, 1)
