-- Per-applicant balances, limits, utilization and arrears of credit-line months.
WITH c AS (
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
FROM g
