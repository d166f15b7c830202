-- DAYS_EMPLOYED with the 365243 sentinel replaced by the median of the other present values, and its flag.
WITH m AS (SELECT median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS med FROM applicants WHERE DAYS_EMPLOYED <> 365243)
SELECT SK_ID_CURR,
       CASE WHEN DAYS_EMPLOYED = 365243 THEN med ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END AS DAYS_EMPLOYED,
       CAST(CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS BIGINT) AS DAYS_EMPLOYED_ANOMALY
FROM applicants, m
