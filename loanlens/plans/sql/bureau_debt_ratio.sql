-- Per-applicant bureau debt floored at 0 after summing, and its ratio to total bureau credit.
WITH t AS (
  SELECT SK_ID_CURR,
         greatest(CAST(coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END), 0)
                       AS DOUBLE), 0.0) AS TOTAL_DEBT_SUM,
         CAST(coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END), 0) AS DOUBLE) AS tcs
  FROM bureau_credits WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, TOTAL_DEBT_SUM,
       CASE WHEN tcs = 0 THEN 0.0 ELSE greatest(TOTAL_DEBT_SUM / tcs, 0.0) END AS DEBT_TO_CREDIT_RATIO
FROM t
