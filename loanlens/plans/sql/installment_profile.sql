-- Per-applicant lateness and underpayment of instalments.
WITH i AS (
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
FROM g
