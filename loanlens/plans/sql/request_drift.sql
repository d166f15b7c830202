WITH employed AS (
  SELECT median(DAYS_EMPLOYED) AS middle FROM applicants WHERE DAYS_EMPLOYED <> 365243),
late AS (
  SELECT SK_ID_CURR, count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0)
    / nullif(count(NUM_INSTALMENT_NUMBER), 0)::DOUBLE AS LATE_PAYMENT_RATIO
  FROM installment_payments GROUP BY SK_ID_CURR),
debt AS (
  SELECT SK_ID_CURR, greatest(sum(AMT_CREDIT_SUM_DEBT) FILTER (WHERE NOT isnan(AMT_CREDIT_SUM_DEBT)), 0)
    / nullif(sum(AMT_CREDIT_SUM) FILTER (WHERE NOT isnan(AMT_CREDIT_SUM)), 0) AS DEBT_TO_CREDIT_RATIO
  FROM bureau_credits GROUP BY SK_ID_CURR),
refused AS (
  SELECT SK_ID_CURR, count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS REFUSED_APPS
  FROM prior_applications GROUP BY SK_ID_CURR),
used AS (
  SELECT SK_ID_CURR, avg(CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 0 ELSE AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END)
    AS MEAN_UTILIZATION_RATIO
  FROM card_months GROUP BY SK_ID_CURR),
baseline AS (
  SELECT feature, x FROM (
    SELECT AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, abs(DAYS_BIRTH) / 365.0::DOUBLE AS age,
      abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN middle ELSE DAYS_EMPLOYED END) / 365.0::DOUBLE AS EMPLOYED_YEARS,
      EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, coalesce(LATE_PAYMENT_RATIO, 0)::DOUBLE AS LATE_PAYMENT_RATIO,
      coalesce(DEBT_TO_CREDIT_RATIO, 0)::DOUBLE AS DEBT_TO_CREDIT_RATIO, coalesce(REFUSED_APPS, 0)::DOUBLE AS REFUSED_APPS,
      coalesce(MEAN_UTILIZATION_RATIO, 0)::DOUBLE AS MEAN_UTILIZATION_RATIO
    FROM applicants CROSS JOIN employed LEFT JOIN late USING (SK_ID_CURR) LEFT JOIN debt USING (SK_ID_CURR)
      LEFT JOIN refused USING (SK_ID_CURR) LEFT JOIN used USING (SK_ID_CURR))
  UNPIVOT INCLUDE NULLS (x FOR feature IN (AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, age, EMPLOYED_YEARS,
    EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, LATE_PAYMENT_RATIO, DEBT_TO_CREDIT_RATIO, REFUSED_APPS, MEAN_UTILIZATION_RATIO))),
inputs AS (
  SELECT day, feature, x FROM (
    SELECT DISTINCT ON (request_id) (received_at AT TIME ZONE 'UTC')::DATE AS day, amt_income AS AMT_INCOME_TOTAL, amt_credit AS AMT_CREDIT,
      amt_annuity AS AMT_ANNUITY, age, employed_years AS EMPLOYED_YEARS, ext_source_1 AS EXT_SOURCE_1,
      ext_source_2 AS EXT_SOURCE_2, ext_source_3 AS EXT_SOURCE_3, late_payment_ratio AS LATE_PAYMENT_RATIO,
      debt_to_credit_ratio AS DEBT_TO_CREDIT_RATIO, refused_apps AS REFUSED_APPS,
      credit_utilization AS MEAN_UTILIZATION_RATIO
    FROM score_requests)
  UNPIVOT INCLUDE NULLS (x FOR feature IN (AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, age, EMPLOYED_YEARS,
    EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, LATE_PAYMENT_RATIO, DEBT_TO_CREDIT_RATIO, REFUSED_APPS, MEAN_UTILIZATION_RATIO))),
known AS (SELECT feature, CASE WHEN NOT isnan(x) THEN x END AS x FROM baseline),
asked AS (SELECT day, feature, CASE WHEN NOT isnan(x) THEN x END AS x FROM inputs),
days AS (
  SELECT day, feature, count(*) AS requests, avg((x IS NULL)::INT) AS missing_share FROM asked GROUP BY day, feature),
-- Every day meets every value of the baseline and of its own, and both running counts are compared there.
points AS (
  SELECT day, feature, x, 1 AS ours, 0 AS base FROM asked WHERE x IS NOT NULL
  UNION ALL
  SELECT day, feature, x, 0, 1 FROM known JOIN (SELECT DISTINCT day FROM asked) ON true WHERE x IS NOT NULL),
running AS (
  SELECT day, feature, sum(ours) OVER upto AS ours, sum(base) OVER upto AS base, sum(ours) OVER whole AS all_ours,
    sum(base) OVER whole AS all_base
  FROM points
  WINDOW upto AS (PARTITION BY day, feature ORDER BY x RANGE UNBOUNDED PRECEDING), whole AS (PARTITION BY day, feature)),
gaps AS (
  SELECT day, feature, max(abs(ours / nullif(all_ours, 0) - base / nullif(all_base, 0))) AS distance
  FROM running GROUP BY day, feature)
SELECT day, feature, requests, missing_share, baseline_missing_share, distance
FROM days JOIN (SELECT feature, avg((x IS NULL)::INT) AS baseline_missing_share FROM known GROUP BY feature) USING (feature)
  LEFT JOIN gaps USING (day, feature)
