-- Every accepted applicant with the 53 history features of the five roll-ups, 0 where there is no history.
WITH keys AS (SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IN (
  SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) = 1)
  AND TARGET IN (0, 1)),
b AS (WITH b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, CREDIT_DAY_OVERDUE,
         CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS overdue_amt,
         CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS credit_sum,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt
  FROM bureau_credits WHERE SK_ID_CURR IS NOT NULL),
t AS (
  SELECT SK_ID_CURR,
         count(SK_ID_BUREAU) AS TOTAL_CREDITS,
         count(SK_ID_BUREAU) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_CREDITS,
         count(SK_ID_BUREAU) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_CREDITS,
         CAST(coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS T,
         CAST(coalesce(max(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS M,
         CAST(coalesce(sum(overdue_amt), 0) AS DOUBLE) AS TOTAL_OVERDUE_AMT,
         CAST(coalesce(sum(credit_sum), 0) AS DOUBLE) AS TOTAL_CREDIT_SUM,
         greatest(CAST(coalesce(sum(debt), 0) AS DOUBLE), 0.0) AS TOTAL_DEBT_SUM
  FROM b GROUP BY SK_ID_CURR),
caps AS (SELECT quantile_cont(T, 0.99) AS cap_t, quantile_cont(M, 0.99) AS cap_m FROM t)
SELECT SK_ID_CURR, TOTAL_CREDITS, ACTIVE_CREDITS, CLOSED_CREDITS,
       CASE WHEN T > cap_t THEN cap_t ELSE T END AS TOTAL_DAYS_OVERDUE,
       CASE WHEN M > cap_m THEN cap_m ELSE M END AS MAX_DAYS_OVERDUE,
       TOTAL_OVERDUE_AMT, TOTAL_CREDIT_SUM, TOTAL_DEBT_SUM,
       CASE WHEN TOTAL_CREDIT_SUM = 0 THEN 0.0 ELSE greatest(TOTAL_DEBT_SUM / TOTAL_CREDIT_SUM, 0.0) END
         AS DEBT_TO_CREDIT_RATIO
FROM t, caps),
p AS (WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS, DAYS_DECISION,
         CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS app,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred,
         CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS cnt
  FROM prior_applications WHERE SK_ID_CURR IS NOT NULL),
r AS (
  SELECT *, CASE WHEN app = 0 THEN 0.0 WHEN app IS NULL OR cred IS NULL THEN NULL ELSE cred / app END AS ratio
  FROM p)
SELECT SK_ID_CURR,
       count(SK_ID_PREV) AS TOTAL_PREV_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS APPROVED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS REFUSED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Canceled') AS CANCELLED_APPS,
       count(SK_ID_PREV) FILTER (WHERE NAME_CONTRACT_STATUS = 'Unused offer') AS UNUSED_APPS,
       coalesce(avg(app), 0.0) AS MEAN_AMT_APPLICATION,
       coalesce(max(app), 0.0) AS MAX_AMT_APPLICATION,
       coalesce(avg(cred), 0.0) AS MEAN_AMT_CREDIT,
       coalesce(max(cred), 0.0) AS MAX_AMT_CREDIT,
       coalesce(avg(ratio), 0.0) AS MEAN_CREDIT_APP_RATIO,
       CAST(coalesce(max(DAYS_DECISION), 0) AS BIGINT) AS RECENT_APPLICATION_DAYS,
       coalesce(avg(cnt), 0.0) AS MEAN_CNT_PAYMENT
FROM r GROUP BY SK_ID_CURR),
i AS (WITH i AS (
  SELECT SK_ID_CURR, NUM_INSTALMENT_NUMBER,
         CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS inst,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS pay,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) OR isnan(DAYS_INSTALMENT) THEN NULL
              ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS dd
  FROM installment_payments WHERE SK_ID_CURR IS NOT NULL),
g AS (
  SELECT SK_ID_CURR,
         coalesce(avg(dd), 0.0) AS MEAN_DAYS_PAYMENT_DIFF,
         coalesce(max(dd), 0.0) AS MAX_DAYS_PAYMENT_DIFF,
         count(dd) FILTER (WHERE dd > 0) AS LATE_PAYMENTS,
         coalesce(avg(inst - pay), 0.0) AS MEAN_AMT_PAYMENT_DIFF,
         coalesce(max(inst - pay), 0.0) AS MAX_AMT_PAYMENT_DIFF,
         count(NUM_INSTALMENT_NUMBER) AS TOTAL_INSTALLMENTS,
         coalesce(avg(inst), 0.0) AS MEAN_AMT_INSTALMENT,
         coalesce(avg(pay), 0.0) AS MEAN_AMT_PAYMENT
  FROM i GROUP BY SK_ID_CURR)
SELECT *, CASE WHEN TOTAL_INSTALLMENTS = 0 THEN 0.0 ELSE LATE_PAYMENTS / TOTAL_INSTALLMENTS END AS LATE_PAYMENT_RATIO
FROM g),
o AS (WITH g AS (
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
FROM g),
c AS (WITH c AS (
  SELECT SK_ID_CURR, SK_ID_PREV, SK_DPD, SK_DPD_DEF,
         CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS bal,
         CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END AS lim,
         CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END AS paid,
         CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END AS drawn
  FROM card_months WHERE SK_ID_CURR IS NOT NULL),
g AS (
  SELECT SK_ID_CURR,
         coalesce(avg(bal), 0.0) AS MEAN_AMT_BALANCE,
         coalesce(max(bal), 0.0) AS MAX_AMT_BALANCE,
         coalesce(avg(lim), 0.0) AS MEAN_CREDIT_LIMIT,
         coalesce(avg(CASE WHEN lim = 0 THEN 0.0 WHEN lim IS NULL OR bal IS NULL THEN NULL ELSE bal / lim END), 0.0)
           AS MEAN_UTILIZATION_RATIO,
         coalesce(avg(SK_DPD), 0.0) AS MEAN_SK_DPD_CC,
         CAST(coalesce(max(SK_DPD), 0) AS BIGINT) AS MAX_SK_DPD_CC,
         coalesce(avg(SK_DPD_DEF), 0.0) AS MEAN_SK_DPD_DEF_CC,
         CAST(coalesce(max(SK_DPD_DEF), 0) AS BIGINT) AS MAX_SK_DPD_DEF_CC,
         count(SK_DPD) FILTER (WHERE SK_DPD > 0) AS MONTHS_OVERDUE_CC,
         coalesce(avg(paid), 0.0) AS MEAN_PAYMENT_TOTAL_CURRENT,
         coalesce(avg(drawn), 0.0) AS MEAN_DRAWINGS_CURRENT,
         count(SK_ID_PREV) AS TOTAL_CC_RECORDS
  FROM c GROUP BY SK_ID_CURR)
SELECT *, CASE WHEN TOTAL_CC_RECORDS = 0 THEN 0.0 ELSE MONTHS_OVERDUE_CC / TOTAL_CC_RECORDS END AS OVERDUE_RATIO_CC
FROM g)
SELECT k.SK_ID_CURR,
       coalesce(b.TOTAL_CREDITS, 0) AS TOTAL_CREDITS,
       coalesce(b.ACTIVE_CREDITS, 0) AS ACTIVE_CREDITS,
       coalesce(b.CLOSED_CREDITS, 0) AS CLOSED_CREDITS,
       coalesce(b.TOTAL_DAYS_OVERDUE, 0) AS TOTAL_DAYS_OVERDUE,
       coalesce(b.MAX_DAYS_OVERDUE, 0) AS MAX_DAYS_OVERDUE,
       coalesce(b.TOTAL_OVERDUE_AMT, 0) AS TOTAL_OVERDUE_AMT,
       coalesce(b.TOTAL_CREDIT_SUM, 0) AS TOTAL_CREDIT_SUM,
       coalesce(b.TOTAL_DEBT_SUM, 0) AS TOTAL_DEBT_SUM,
       coalesce(b.DEBT_TO_CREDIT_RATIO, 0) AS DEBT_TO_CREDIT_RATIO,
       coalesce(p.TOTAL_PREV_APPS, 0) AS TOTAL_PREV_APPS,
       coalesce(p.APPROVED_APPS, 0) AS APPROVED_APPS,
       coalesce(p.REFUSED_APPS, 0) AS REFUSED_APPS,
       coalesce(p.CANCELLED_APPS, 0) AS CANCELLED_APPS,
       coalesce(p.UNUSED_APPS, 0) AS UNUSED_APPS,
       coalesce(p.MEAN_AMT_APPLICATION, 0) AS MEAN_AMT_APPLICATION,
       coalesce(p.MAX_AMT_APPLICATION, 0) AS MAX_AMT_APPLICATION,
       coalesce(p.MEAN_AMT_CREDIT, 0) AS MEAN_AMT_CREDIT,
       coalesce(p.MAX_AMT_CREDIT, 0) AS MAX_AMT_CREDIT,
       coalesce(p.MEAN_CREDIT_APP_RATIO, 0) AS MEAN_CREDIT_APP_RATIO,
       coalesce(p.RECENT_APPLICATION_DAYS, 0) AS RECENT_APPLICATION_DAYS,
       coalesce(p.MEAN_CNT_PAYMENT, 0) AS MEAN_CNT_PAYMENT,
       coalesce(i.MEAN_DAYS_PAYMENT_DIFF, 0) AS MEAN_DAYS_PAYMENT_DIFF,
       coalesce(i.MAX_DAYS_PAYMENT_DIFF, 0) AS MAX_DAYS_PAYMENT_DIFF,
       coalesce(i.LATE_PAYMENTS, 0) AS LATE_PAYMENTS,
       coalesce(i.MEAN_AMT_PAYMENT_DIFF, 0) AS MEAN_AMT_PAYMENT_DIFF,
       coalesce(i.MAX_AMT_PAYMENT_DIFF, 0) AS MAX_AMT_PAYMENT_DIFF,
       coalesce(i.TOTAL_INSTALLMENTS, 0) AS TOTAL_INSTALLMENTS,
       coalesce(i.MEAN_AMT_INSTALMENT, 0) AS MEAN_AMT_INSTALMENT,
       coalesce(i.MEAN_AMT_PAYMENT, 0) AS MEAN_AMT_PAYMENT,
       coalesce(i.LATE_PAYMENT_RATIO, 0) AS LATE_PAYMENT_RATIO,
       coalesce(o.MEAN_SK_DPD, 0) AS MEAN_SK_DPD,
       coalesce(o.MAX_SK_DPD, 0) AS MAX_SK_DPD,
       coalesce(o.MEAN_SK_DPD_DEF, 0) AS MEAN_SK_DPD_DEF,
       coalesce(o.MAX_SK_DPD_DEF, 0) AS MAX_SK_DPD_DEF,
       coalesce(o.MONTHS_OVERDUE, 0) AS MONTHS_OVERDUE,
       coalesce(o.TOTAL_POS_RECORDS, 0) AS TOTAL_POS_RECORDS,
       coalesce(o.COMPLETED_CONTRACTS, 0) AS COMPLETED_CONTRACTS,
       coalesce(o.ACTIVE_CONTRACTS, 0) AS ACTIVE_CONTRACTS,
       coalesce(o.MEAN_CNT_INSTALMENT_FUTURE, 0) AS MEAN_CNT_INSTALMENT_FUTURE,
       coalesce(o.OVERDUE_RATIO, 0) AS OVERDUE_RATIO,
       coalesce(c.MEAN_AMT_BALANCE, 0) AS MEAN_AMT_BALANCE,
       coalesce(c.MAX_AMT_BALANCE, 0) AS MAX_AMT_BALANCE,
       coalesce(c.MEAN_CREDIT_LIMIT, 0) AS MEAN_CREDIT_LIMIT,
       coalesce(c.MEAN_UTILIZATION_RATIO, 0) AS MEAN_UTILIZATION_RATIO,
       coalesce(c.MEAN_SK_DPD_CC, 0) AS MEAN_SK_DPD_CC,
       coalesce(c.MAX_SK_DPD_CC, 0) AS MAX_SK_DPD_CC,
       coalesce(c.MEAN_SK_DPD_DEF_CC, 0) AS MEAN_SK_DPD_DEF_CC,
       coalesce(c.MAX_SK_DPD_DEF_CC, 0) AS MAX_SK_DPD_DEF_CC,
       coalesce(c.MONTHS_OVERDUE_CC, 0) AS MONTHS_OVERDUE_CC,
       coalesce(c.MEAN_PAYMENT_TOTAL_CURRENT, 0) AS MEAN_PAYMENT_TOTAL_CURRENT,
       coalesce(c.MEAN_DRAWINGS_CURRENT, 0) AS MEAN_DRAWINGS_CURRENT,
       coalesce(c.TOTAL_CC_RECORDS, 0) AS TOTAL_CC_RECORDS,
       coalesce(c.OVERDUE_RATIO_CC, 0) AS OVERDUE_RATIO_CC
FROM keys k
LEFT JOIN b ON b.SK_ID_CURR = k.SK_ID_CURR
LEFT JOIN p ON p.SK_ID_CURR = k.SK_ID_CURR
LEFT JOIN i ON i.SK_ID_CURR = k.SK_ID_CURR
LEFT JOIN o ON o.SK_ID_CURR = k.SK_ID_CURR
LEFT JOIN c ON c.SK_ID_CURR = k.SK_ID_CURR
