-- Per-applicant total and maximum bureau days overdue, each capped at its
-- linearly interpolated 0.99 quantile over all bureau applicants.
WITH t AS (
  SELECT SK_ID_CURR,
         CAST(coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS T,
         CAST(coalesce(max(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS M
  FROM bureau_credits WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
caps AS (SELECT quantile_cont(T, 0.99) AS cap_t, quantile_cont(M, 0.99) AS cap_m FROM t)
SELECT SK_ID_CURR,
       CASE WHEN T > cap_t THEN cap_t ELSE T END AS TOTAL_DAYS_OVERDUE,
       CASE WHEN M > cap_m THEN cap_m ELSE M END AS MAX_DAYS_OVERDUE
FROM t, caps
