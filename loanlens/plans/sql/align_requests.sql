-- The twelve form inputs of every valid request as (feature, value).
WITH r AS (
  SELECT *,
         concat_ws(',',
           CASE WHEN amt_income IS NULL OR isnan(amt_income) OR isinf(amt_income) THEN 'amt_income' END,
           CASE WHEN amt_credit IS NULL OR isnan(amt_credit) OR isinf(amt_credit) THEN 'amt_credit' END,
           CASE WHEN amt_annuity IS NULL OR isnan(amt_annuity) OR isinf(amt_annuity) THEN 'amt_annuity' END,
           CASE WHEN age IS NULL OR isnan(age) OR NOT (age BETWEEN 20 AND 70) THEN 'age' END,
           CASE WHEN employed_years IS NULL OR isnan(employed_years) OR NOT (employed_years BETWEEN 0 AND 40)
                THEN 'employed_years' END,
           CASE WHEN ext_source_1 IS NULL OR isnan(ext_source_1) OR NOT (ext_source_1 BETWEEN 0 AND 1)
                THEN 'ext_source_1' END,
           CASE WHEN ext_source_2 IS NULL OR isnan(ext_source_2) OR NOT (ext_source_2 BETWEEN 0 AND 1)
                THEN 'ext_source_2' END,
           CASE WHEN ext_source_3 IS NULL OR isnan(ext_source_3) OR NOT (ext_source_3 BETWEEN 0 AND 1)
                THEN 'ext_source_3' END,
           CASE WHEN late_payment_ratio IS NULL OR isnan(late_payment_ratio)
                     OR NOT (late_payment_ratio BETWEEN 0 AND 1) THEN 'late_payment_ratio' END,
           CASE WHEN debt_to_credit_ratio IS NULL OR isnan(debt_to_credit_ratio)
                     OR NOT (debt_to_credit_ratio BETWEEN 0 AND 1) THEN 'debt_to_credit_ratio' END,
           CASE WHEN refused_apps IS NULL OR isnan(refused_apps) OR NOT (refused_apps BETWEEN 0 AND 10)
                     OR refused_apps <> floor(refused_apps) THEN 'refused_apps' END,
           CASE WHEN credit_utilization IS NULL OR isnan(credit_utilization)
                     OR NOT (credit_utilization BETWEEN 0 AND 1) THEN 'credit_utilization' END) AS failing
  FROM score_requests),
v AS (SELECT * FROM r WHERE failing = '')
SELECT request_id, timezone('UTC', received_at) AS received_at, 'AMT_INCOME_TOTAL' AS feature, amt_income AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'AMT_CREDIT' AS feature, amt_credit AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'AMT_ANNUITY' AS feature, amt_annuity AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'age' AS feature, age AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'EMPLOYED_YEARS' AS feature, employed_years AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'EXT_SOURCE_1' AS feature, ext_source_1 AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'EXT_SOURCE_2' AS feature, ext_source_2 AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'EXT_SOURCE_3' AS feature, ext_source_3 AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'LATE_PAYMENT_RATIO' AS feature, late_payment_ratio AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'DEBT_TO_CREDIT_RATIO' AS feature, debt_to_credit_ratio AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'REFUSED_APPS' AS feature, refused_apps AS value FROM v
UNION ALL SELECT request_id, timezone('UTC', received_at) AS received_at, 'MEAN_UTILIZATION_RATIO' AS feature, credit_utilization AS value FROM v
