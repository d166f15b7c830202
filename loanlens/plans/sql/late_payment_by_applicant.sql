-- Instalment lateness of every applicant, 0 in every column without payment rows.
WITH i AS (
  SELECT SK_ID_CURR, NUM_INSTALMENT_NUMBER,
         CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS inst,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS pay,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) OR isnan(DAYS_INSTALMENT) THEN NULL
              ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS dd
  FROM installment_payments WHERE SK_ID_CURR IS NOT NULL),
g AS (
  SELECT SK_ID_CURR,
         avg(dd) AS mdd, max(dd) AS xdd, count(dd) FILTER (WHERE dd > 0) AS late,
         avg(inst - pay) AS mad, max(inst - pay) AS xad, count(NUM_INSTALMENT_NUMBER) AS total,
         avg(inst) AS minst, avg(pay) AS mpay
  FROM i GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR,
       coalesce(mdd, 0.0) AS MEAN_DAYS_PAYMENT_DIFF,
       coalesce(xdd, 0.0) AS MAX_DAYS_PAYMENT_DIFF,
       coalesce(late, 0) AS LATE_PAYMENTS,
       coalesce(mad, 0.0) AS MEAN_AMT_PAYMENT_DIFF,
       coalesce(xad, 0.0) AS MAX_AMT_PAYMENT_DIFF,
       coalesce(total, 0) AS TOTAL_INSTALLMENTS,
       coalesce(minst, 0.0) AS MEAN_AMT_INSTALMENT,
       coalesce(mpay, 0.0) AS MEAN_AMT_PAYMENT,
       CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE late / total END AS LATE_PAYMENT_RATIO
FROM applicants a LEFT JOIN g ON a.SK_ID_CURR = g.SK_ID_CURR
