-- Income, credit and annuity capped at their linearly interpolated 0.99 quantile.
WITH a AS (
  SELECT SK_ID_CURR,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS inc,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred,
         CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS ann
  FROM applicants),
q AS (SELECT quantile_cont(inc, 0.99) AS qi, quantile_cont(cred, 0.99) AS qc, quantile_cont(ann, 0.99) AS qa FROM a)
SELECT SK_ID_CURR,
       CASE WHEN inc > qi THEN qi ELSE inc END AS AMT_INCOME_TOTAL,
       CASE WHEN cred > qc THEN qc ELSE cred END AS AMT_CREDIT,
       CASE WHEN ann > qa THEN qa ELSE ann END AS AMT_ANNUITY
FROM a, q
