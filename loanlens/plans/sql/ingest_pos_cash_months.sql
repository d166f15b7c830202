-- The typed pos_cash_months table: every row kept, NaN and missing tokens as NULL.
SELECT SK_ID_PREV,
       SK_ID_CURR,
       MONTHS_BALANCE,
       CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END AS CNT_INSTALMENT,
       CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END AS CNT_INSTALMENT_FUTURE,
       CASE WHEN NAME_CONTRACT_STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NAME_CONTRACT_STATUS END AS NAME_CONTRACT_STATUS,
       SK_DPD,
       SK_DPD_DEF
FROM pos_cash_months
