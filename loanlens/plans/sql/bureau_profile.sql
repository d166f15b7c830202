-- Per-applicant bureau counts, arrears and exposure; the two days-overdue
-- totals are capped at their 0.99 quantile over all bureau applicants.
WITH b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, CREDIT_DAY_OVERDUE,
         CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS overdue_amt,
         CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS credit_sum,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt
  FROM bureau_credits WHERE SK_ID_CURR IS NOT NULL),
t AS (
  SELECT SK_ID_CURR,
         count(SK_ID_BUREAU) AS TOTAL_CREDITS,
         count(SK_ID_BUREAU) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_CREDITS,
         count(SK_ID_BUREAU) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_CREDITS,
         CAST(coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS T,
         CAST(coalesce(max(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS M,
         CAST(coalesce(sum(overdue_amt), 0) AS DOUBLE) AS TOTAL_OVERDUE_AMT,
         CAST(coalesce(sum(credit_sum), 0) AS DOUBLE) AS TOTAL_CREDIT_SUM,
         greatest(CAST(coalesce(sum(debt), 0) AS DOUBLE), 0.0) AS TOTAL_DEBT_SUM
  FROM b GROUP BY SK_ID_CURR),
caps AS (SELECT quantile_cont(T, 0.99) AS cap_t, quantile_cont(M, 0.99) AS cap_m FROM t)
SELECT SK_ID_CURR, TOTAL_CREDITS, ACTIVE_CREDITS, CLOSED_CREDITS,
       CASE WHEN T > cap_t THEN cap_t ELSE T END AS TOTAL_DAYS_OVERDUE,
       CASE WHEN M > cap_m THEN cap_m ELSE M END AS MAX_DAYS_OVERDUE,
       TOTAL_OVERDUE_AMT, TOTAL_CREDIT_SUM, TOTAL_DEBT_SUM,
       CASE WHEN TOTAL_CREDIT_SUM = 0 THEN 0.0 ELSE greatest(TOTAL_DEBT_SUM / TOTAL_CREDIT_SUM, 0.0) END
         AS DEBT_TO_CREDIT_RATIO
FROM t, caps
