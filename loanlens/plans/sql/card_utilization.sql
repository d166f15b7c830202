-- Balance over credit limit of every credit-line month; 0 on a zero limit.
WITH c AS (
  SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
         CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS bal,
         CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END AS lim
  FROM card_months)
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
       CASE WHEN lim = 0 THEN 0.0 WHEN lim IS NULL OR bal IS NULL THEN NULL ELSE bal / lim END AS UTILIZATION_RATIO
FROM c
