-- Days late and amount short of every instalment row; NaN counts as missing.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
       CASE WHEN isnan(DAYS_ENTRY_PAYMENT) OR isnan(DAYS_INSTALMENT) THEN NULL
            ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS DAYS_PAYMENT_DIFF,
       CASE WHEN isnan(AMT_INSTALMENT) OR isnan(AMT_PAYMENT) THEN NULL
            ELSE AMT_INSTALMENT - AMT_PAYMENT END AS AMT_PAYMENT_DIFF
FROM installment_payments
