-- Per-applicant days past due and status counts of point-of-sale and cash loan months.
WITH g AS (
  SELECT SK_ID_CURR,
         coalesce(avg(SK_DPD), 0.0) AS MEAN_SK_DPD,
         CAST(coalesce(max(SK_DPD), 0) AS BIGINT) AS MAX_SK_DPD,
         coalesce(avg(SK_DPD_DEF), 0.0) AS MEAN_SK_DPD_DEF,
         CAST(coalesce(max(SK_DPD_DEF), 0) AS BIGINT) AS MAX_SK_DPD_DEF,
         count(SK_DPD) FILTER (WHERE SK_DPD > 0) AS MONTHS_OVERDUE,
         count(SK_ID_PREV) AS TOTAL_POS_RECORDS,
         count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Completed') AS COMPLETED_CONTRACTS,
         count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active') AS ACTIVE_CONTRACTS,
         coalesce(avg(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END), 0.0)
           AS MEAN_CNT_INSTALMENT_FUTURE
  FROM pos_cash_months WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT *, CASE WHEN TOTAL_POS_RECORDS = 0 THEN 0.0 ELSE MONTHS_OVERDUE / TOTAL_POS_RECORDS END AS OVERDUE_RATIO
FROM g
