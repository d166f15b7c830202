-- Five affordability ratios from the applicant's own values; NULL on a missing operand or zero denominator.
WITH m AS (SELECT median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS med FROM applicants WHERE DAYS_EMPLOYED <> 365243),
a AS (
  SELECT SK_ID_CURR,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS inc,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred,
         CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS ann,
         abs(CAST(DAYS_BIRTH AS DOUBLE)) / 365.0 AS age,
         abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN med ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END) / 365.0 AS emp
  FROM applicants, m)
SELECT SK_ID_CURR,
       cred / nullif(inc, 0) AS CREDIT_INCOME_RATIO,
       ann / nullif(inc, 0) AS ANNUITY_INCOME_RATIO,
       cred / nullif(ann, 0) AS CREDIT_TERM,
       emp / nullif(age, 0) AS DAYS_EMPLOYED_RATIO,
       age / nullif(inc, 0) AS AGE_INCOME_RATIO
FROM a
