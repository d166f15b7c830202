"""Column and feature names of the five history roll-ups, in attachment order."""

from __future__ import annotations

KEY = "SK_ID_CURR"

BUREAU_COLUMNS = ["SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "CREDIT_DAY_OVERDUE", "AMT_CREDIT_SUM_OVERDUE",
                  "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"]
PREVIOUS_COLUMNS = ["SK_ID_CURR", "SK_ID_PREV", "NAME_CONTRACT_STATUS", "AMT_APPLICATION", "AMT_CREDIT",
                    "DAYS_DECISION", "CNT_PAYMENT"]
INSTALLMENT_COLUMNS = ["SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
                       "AMT_INSTALMENT", "AMT_PAYMENT"]
POS_CASH_COLUMNS = ["SK_ID_CURR", "SK_ID_PREV", "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF",
                    "CNT_INSTALMENT_FUTURE"]
CARD_COLUMNS = ["SK_ID_CURR", "SK_ID_PREV", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "SK_DPD", "SK_DPD_DEF",
                "AMT_PAYMENT_TOTAL_CURRENT", "AMT_DRAWINGS_CURRENT"]

BUREAU_FEATURES = ["TOTAL_CREDITS", "ACTIVE_CREDITS", "CLOSED_CREDITS", "TOTAL_DAYS_OVERDUE", "MAX_DAYS_OVERDUE",
                   "TOTAL_OVERDUE_AMT", "TOTAL_CREDIT_SUM", "TOTAL_DEBT_SUM", "DEBT_TO_CREDIT_RATIO"]
PREVIOUS_FEATURES = ["TOTAL_PREV_APPS", "APPROVED_APPS", "REFUSED_APPS", "CANCELLED_APPS", "UNUSED_APPS",
                     "MEAN_AMT_APPLICATION", "MAX_AMT_APPLICATION", "MEAN_AMT_CREDIT", "MAX_AMT_CREDIT",
                     "MEAN_CREDIT_APP_RATIO", "RECENT_APPLICATION_DAYS", "MEAN_CNT_PAYMENT"]
INSTALLMENT_FEATURES = ["MEAN_DAYS_PAYMENT_DIFF", "MAX_DAYS_PAYMENT_DIFF", "LATE_PAYMENTS", "MEAN_AMT_PAYMENT_DIFF",
                        "MAX_AMT_PAYMENT_DIFF", "TOTAL_INSTALLMENTS", "MEAN_AMT_INSTALMENT", "MEAN_AMT_PAYMENT",
                        "LATE_PAYMENT_RATIO"]
POS_CASH_FEATURES = ["MEAN_SK_DPD", "MAX_SK_DPD", "MEAN_SK_DPD_DEF", "MAX_SK_DPD_DEF", "MONTHS_OVERDUE",
                     "TOTAL_POS_RECORDS", "COMPLETED_CONTRACTS", "ACTIVE_CONTRACTS", "MEAN_CNT_INSTALMENT_FUTURE",
                     "OVERDUE_RATIO"]
CARD_FEATURES = ["MEAN_AMT_BALANCE", "MAX_AMT_BALANCE", "MEAN_CREDIT_LIMIT", "MEAN_UTILIZATION_RATIO",
                 "MEAN_SK_DPD_CC", "MAX_SK_DPD_CC", "MEAN_SK_DPD_DEF_CC", "MAX_SK_DPD_DEF_CC", "MONTHS_OVERDUE_CC",
                 "MEAN_PAYMENT_TOTAL_CURRENT", "MEAN_DRAWINGS_CURRENT", "TOTAL_CC_RECORDS", "OVERDUE_RATIO_CC"]

HISTORY_FEATURES = BUREAU_FEATURES + PREVIOUS_FEATURES + INSTALLMENT_FEATURES + POS_CASH_FEATURES + CARD_FEATURES

# Feature groups by history source, in the order they are attached.
SOURCE_FEATURES = {
    "bureau": BUREAU_FEATURES,
    "previous": PREVIOUS_FEATURES,
    "installments": INSTALLMENT_FEATURES,
    "pos_cash": POS_CASH_FEATURES,
    "card": CARD_FEATURES,
}
