-- Applicant age in fractional years.
SELECT SK_ID_CURR, abs(CAST(DAYS_BIRTH AS DOUBLE)) / 365.0 AS age FROM applicants
