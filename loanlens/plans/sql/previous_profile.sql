-- Per-applicant outcomes, amounts and recency of earlier applications.
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS, DAYS_DECISION,
         CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS app,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred,
         CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS cnt
  FROM prior_applications WHERE SK_ID_CURR IS NOT NULL),
r AS (
  SELECT *, CASE WHEN app = 0 THEN 0.0 WHEN app IS NULL OR cred IS NULL THEN NULL ELSE cred / app END AS ratio
  FROM p)
SELECT SK_ID_CURR,
       count(SK_ID_PREV) AS TOTAL_PREV_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS APPROVED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS REFUSED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Canceled') AS CANCELLED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Unused offer') AS UNUSED_APPS,
       coalesce(avg(app), 0.0) AS MEAN_AMT_APPLICATION,
       coalesce(max(app), 0.0) AS MAX_AMT_APPLICATION,
       coalesce(avg(cred), 0.0) AS MEAN_AMT_CREDIT,
       coalesce(max(cred), 0.0) AS MAX_AMT_CREDIT,
       coalesce(avg(ratio), 0.0) AS MEAN_CREDIT_APP_RATIO,
       CAST(coalesce(max(DAYS_DECISION), 0) AS BIGINT) AS RECENT_APPLICATION_DAYS,
       coalesce(avg(cnt), 0.0) AS MEAN_CNT_PAYMENT
FROM r GROUP BY SK_ID_CURR
