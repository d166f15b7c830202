-- Employment tenure in fractional years after the sentinel is repaired.
WITH m AS (SELECT median(CAST(DAYS_EMPLOYED AS DOUBLE)) AS med FROM applicants WHERE DAYS_EMPLOYED <> 365243)
SELECT SK_ID_CURR,
       abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN med ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END) / 365.0 AS EMPLOYED_YEARS
FROM applicants, m
