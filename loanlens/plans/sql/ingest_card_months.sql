-- The typed card_months table: every row kept, NaN and missing tokens as NULL.
SELECT SK_ID_PREV,
       SK_ID_CURR,
       MONTHS_BALANCE,
       CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS AMT_BALANCE,
       CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END AS AMT_CREDIT_LIMIT_ACTUAL,
       CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END AS AMT_DRAWINGS_CURRENT,
       CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END AS AMT_INST_MIN_REGULARITY,
       CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END AS AMT_PAYMENT_TOTAL_CURRENT,
       CASE WHEN NAME_CONTRACT_STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_CONTRACT_STATUS END AS NAME_CONTRACT_STATUS,
       SK_DPD,
       SK_DPD_DEF
FROM card_months
