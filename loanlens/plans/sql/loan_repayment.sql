WITH paid AS (
  SELECT SK_ID_PREV, count(*) AS payments,
    count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0) AS late_payments,
    max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) FILTER (WHERE NOT isnan(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT)) AS max_days_late,
    sum(AMT_PAYMENT) FILTER (WHERE NOT isnan(AMT_PAYMENT)) AS amount_paid
  FROM installment_payments GROUP BY SK_ID_PREV),
months AS (
  SELECT SK_ID_PREV, count(*) AS months, count(*) FILTER (WHERE SK_DPD > 0) AS months_overdue, max(SK_DPD) AS max_dpd
  FROM (SELECT SK_ID_PREV, SK_DPD FROM pos_cash_months UNION ALL SELECT SK_ID_PREV, SK_DPD FROM card_months)
  GROUP BY SK_ID_PREV)
SELECT l.SK_ID_PREV, l.SK_ID_CURR, l.NAME_CONTRACT_STATUS, coalesce(payments, 0) AS payments,
  coalesce(late_payments, 0) AS late_payments, max_days_late, coalesce(amount_paid, 0.0) AS amount_paid,
  coalesce(months, 0) AS months, coalesce(months_overdue, 0) AS months_overdue, max_dpd
FROM prior_applications l LEFT JOIN paid USING (SK_ID_PREV) LEFT JOIN months USING (SK_ID_PREV)
