-- Per history table: rows, null and orphan keys, exact repeats, applicant coverage.
WITH apps AS (SELECT DISTINCT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL),
n AS (SELECT count(*) AS n FROM apps),
audit AS (
  SELECT 'bureau_credits' AS source, count(*) AS total_rows,
         count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_key_rows,
         count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps))
           AS orphan_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_credits)) AS repeated_rows,
         (SELECT count(DISTINCT SK_ID_CURR) FROM bureau_credits WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps))
           AS applicants_covered
  FROM bureau_credits
  UNION ALL
  SELECT 'prior_applications', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL),
         count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prior_applications)),
         (SELECT count(DISTINCT SK_ID_CURR) FROM prior_applications WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps))
  FROM prior_applications
  UNION ALL
  SELECT 'installment_payments', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL),
         count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installment_payments)),
         (SELECT count(DISTINCT SK_ID_CURR) FROM installment_payments
          WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps))
  FROM installment_payments
  UNION ALL
  SELECT 'pos_cash_months', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL),
         count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_months)),
         (SELECT count(DISTINCT SK_ID_CURR) FROM pos_cash_months WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps))
  FROM pos_cash_months
  UNION ALL
  SELECT 'card_months', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL),
         count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_months)),
         (SELECT count(DISTINCT SK_ID_CURR) FROM card_months WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps))
  FROM card_months)
SELECT source, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_key_rows AS BIGINT) AS null_key_rows,
       CAST(orphan_rows AS BIGINT) AS orphan_rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(applicants_covered AS BIGINT) AS applicants_covered,
       CAST(n - applicants_covered AS BIGINT) AS applicants_without
FROM audit, n
