-- Row weights: 11.38 for a defaulter, 1.0 otherwise.
SELECT SK_ID_CURR, TARGET, CASE WHEN TARGET = 1 THEN 11.38 ELSE 1.0 END AS weight FROM applicants
