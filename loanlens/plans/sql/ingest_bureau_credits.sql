-- The typed bureau_credits table: every row kept, NaN and missing tokens as NULL.
SELECT SK_ID_CURR,
       SK_ID_BUREAU,
       CASE WHEN CREDIT_ACTIVE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CREDIT_ACTIVE END AS CREDIT_ACTIVE,
       CASE WHEN CREDIT_CURRENCY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CREDIT_CURRENCY END AS CREDIT_CURRENCY,
       DAYS_CREDIT,
       CREDIT_DAY_OVERDUE,
       CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE,
       CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS AMT_CREDIT_MAX_OVERDUE,
       CNT_CREDIT_PROLONG,
       CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
       CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT,
       CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END AS AMT_CREDIT_SUM_LIMIT,
       CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS AMT_CREDIT_SUM_OVERDUE,
       CASE WHEN CREDIT_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CREDIT_TYPE END AS CREDIT_TYPE,
       DAYS_CREDIT_UPDATE,
       CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY
FROM bureau_credits
