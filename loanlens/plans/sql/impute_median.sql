-- Numeric applicant columns as DOUBLE with gaps filled by the column's median.
WITH a AS (SELECT SK_ID_CURR,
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
  FROM applicants),
m AS (SELECT median(CNT_CHILDREN) AS CNT_CHILDREN,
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
  FROM a)
SELECT a.SK_ID_CURR,
       a.TARGET,
       a.NAME_CONTRACT_TYPE,
       a.CODE_GENDER,
       a.FLAG_OWN_CAR,
       a.FLAG_OWN_REALTY,
       coalesce(a.CNT_CHILDREN, m.CNT_CHILDREN) AS CNT_CHILDREN,
       coalesce(a.AMT_INCOME_TOTAL, m.AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL,
       coalesce(a.AMT_CREDIT, m.AMT_CREDIT) AS AMT_CREDIT,
       coalesce(a.AMT_ANNUITY, m.AMT_ANNUITY) AS AMT_ANNUITY,
       coalesce(a.AMT_GOODS_PRICE, m.AMT_GOODS_PRICE) AS AMT_GOODS_PRICE,
       coalesce(a.REGION_POPULATION_RELATIVE, m.REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE,
       coalesce(a.DAYS_BIRTH, m.DAYS_BIRTH) AS DAYS_BIRTH,
       coalesce(a.DAYS_EMPLOYED, m.DAYS_EMPLOYED) AS DAYS_EMPLOYED,
       coalesce(a.DAYS_REGISTRATION, m.DAYS_REGISTRATION) AS DAYS_REGISTRATION,
       coalesce(a.DAYS_ID_PUBLISH, m.DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH,
       coalesce(a.OWN_CAR_AGE, m.OWN_CAR_AGE) AS OWN_CAR_AGE,
       coalesce(a.FLAG_MOBIL, m.FLAG_MOBIL) AS FLAG_MOBIL,
       coalesce(a.FLAG_EMP_PHONE, m.FLAG_EMP_PHONE) AS FLAG_EMP_PHONE,
       coalesce(a.FLAG_WORK_PHONE, m.FLAG_WORK_PHONE) AS FLAG_WORK_PHONE,
       coalesce(a.FLAG_PHONE, m.FLAG_PHONE) AS FLAG_PHONE,
       coalesce(a.FLAG_EMAIL, m.FLAG_EMAIL) AS FLAG_EMAIL,
       a.OCCUPATION_TYPE,
       coalesce(a.CNT_FAM_MEMBERS, m.CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS,
       coalesce(a.REGION_RATING_CLIENT, m.REGION_RATING_CLIENT) AS REGION_RATING_CLIENT,
       a.WEEKDAY_APPR_PROCESS_START,
       coalesce(a.HOUR_APPR_PROCESS_START, m.HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START,
       a.ORGANIZATION_TYPE,
       coalesce(a.EXT_SOURCE_1, m.EXT_SOURCE_1) AS EXT_SOURCE_1,
       coalesce(a.EXT_SOURCE_2, m.EXT_SOURCE_2) AS EXT_SOURCE_2,
       coalesce(a.EXT_SOURCE_3, m.EXT_SOURCE_3) AS EXT_SOURCE_3,
       coalesce(a.APARTMENTS_AVG, m.APARTMENTS_AVG) AS APARTMENTS_AVG,
       coalesce(a.YEARS_BUILD_AVG, m.YEARS_BUILD_AVG) AS YEARS_BUILD_AVG,
       coalesce(a.COMMONAREA_AVG, m.COMMONAREA_AVG) AS COMMONAREA_AVG,
       coalesce(a.FLOORSMIN_AVG, m.FLOORSMIN_AVG) AS FLOORSMIN_AVG,
       coalesce(a.LANDAREA_AVG, m.LANDAREA_AVG) AS LANDAREA_AVG,
       coalesce(a.TOTALAREA_MODE, m.TOTALAREA_MODE) AS TOTALAREA_MODE,
       a.EMERGENCYSTATE_MODE,
       a.HOUSETYPE_MODE,
       a.WALLSMATERIAL_MODE,
       a.NAME_TYPE_SUITE,
       a.NAME_INCOME_TYPE,
       a.NAME_EDUCATION_TYPE,
       a.NAME_FAMILY_STATUS,
       a.NAME_HOUSING_TYPE,
       coalesce(a.OBS_30_CNT_SOCIAL_CIRCLE, m.OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
       coalesce(a.DEF_30_CNT_SOCIAL_CIRCLE, m.DEF_30_CNT_SOCIAL_CIRCLE) AS DEF_30_CNT_SOCIAL_CIRCLE,
       coalesce(a.DAYS_LAST_PHONE_CHANGE, m.DAYS_LAST_PHONE_CHANGE) AS DAYS_LAST_PHONE_CHANGE,
       coalesce(a.FLAG_DOCUMENT_3, m.FLAG_DOCUMENT_3) AS FLAG_DOCUMENT_3,
       coalesce(a.FLAG_DOCUMENT_6, m.FLAG_DOCUMENT_6) AS FLAG_DOCUMENT_6,
       coalesce(a.FLAG_DOCUMENT_8, m.FLAG_DOCUMENT_8) AS FLAG_DOCUMENT_8,
       coalesce(a.AMT_REQ_CREDIT_BUREAU_YEAR, m.AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR
FROM a, m
