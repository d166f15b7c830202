-- Credit granted over credit asked for; 0 when nothing was asked for.
WITH p AS (
  SELECT SK_ID_PREV, SK_ID_CURR,
         CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS app,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred
  FROM prior_applications)
SELECT SK_ID_PREV, SK_ID_CURR,
       CASE WHEN app = 0 THEN 0.0 WHEN app IS NULL OR cred IS NULL THEN NULL ELSE cred / app END AS CREDIT_APP_RATIO
FROM p
