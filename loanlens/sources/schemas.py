"""Declared schemas of the lending tables.

Every reader binds columns by name under these schemas instead of inferring
types, so a stray text token can never turn a numeric column into strings and
the typed tables look the same on every run.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(), "timestamp": T.TimestampType()}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


APPLICANTS = _schema(
    "SK_ID_CURR bigint, TARGET bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, "
    "FLAG_OWN_REALTY string, CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, "
    "AMT_GOODS_PRICE double, REGION_POPULATION_RELATIVE double, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, "
    "DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, OWN_CAR_AGE double, FLAG_MOBIL bigint, FLAG_EMP_PHONE bigint, "
    "FLAG_WORK_PHONE bigint, FLAG_PHONE bigint, FLAG_EMAIL bigint, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, "
    "REGION_RATING_CLIENT bigint, WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, "
    "ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, "
    "YEARS_BUILD_AVG double, COMMONAREA_AVG double, FLOORSMIN_AVG double, LANDAREA_AVG double, TOTALAREA_MODE double, "
    "EMERGENCYSTATE_MODE string, HOUSETYPE_MODE string, WALLSMATERIAL_MODE string, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, "
    "OBS_30_CNT_SOCIAL_CIRCLE double, DEF_30_CNT_SOCIAL_CIRCLE double, DAYS_LAST_PHONE_CHANGE double, "
    "FLAG_DOCUMENT_3 bigint, FLAG_DOCUMENT_6 bigint, FLAG_DOCUMENT_8 bigint, AMT_REQ_CREDIT_BUREAU_YEAR double"
)

BUREAU_CREDITS = _schema(
    "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT bigint, "
    "CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, "
    "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM_OVERDUE double, "
    "CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, AMT_ANNUITY double"
)

PRIOR_APPLICATIONS = _schema(
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, AMT_APPLICATION double, "
    "AMT_CREDIT double, AMT_GOODS_PRICE double, NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, CNT_PAYMENT double, "
    "NAME_YIELD_GROUP string, DAYS_FIRST_DUE double"
)

INSTALLMENT_PAYMENTS = _schema(
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, "
    "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
)

POS_CASH_MONTHS = _schema(
    "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double, "
    "NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
)

CARD_MONTHS = _schema(
    "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double, "
    "AMT_DRAWINGS_CURRENT double, AMT_INST_MIN_REGULARITY double, AMT_PAYMENT_TOTAL_CURRENT double, "
    "NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
)

SCORE_REQUESTS = _schema(
    "request_id bigint, received_at timestamp, submitted_at timestamp, channel string, amt_income double, "
    "amt_credit double, amt_annuity double, age double, employed_years double, ext_source_1 double, "
    "ext_source_2 double, ext_source_3 double, late_payment_ratio double, debt_to_credit_ratio double, "
    "refused_apps double, credit_utilization double"
)

SCHEMAS = {
    "applicants": APPLICANTS,
    "bureau_credits": BUREAU_CREDITS,
    "prior_applications": PRIOR_APPLICATIONS,
    "installment_payments": INSTALLMENT_PAYMENTS,
    "pos_cash_months": POS_CASH_MONTHS,
    "card_months": CARD_MONTHS,
    "score_requests": SCORE_REQUESTS,
}

HISTORY_TABLES = ("bureau_credits", "prior_applications", "installment_payments", "pos_cash_months", "card_months")
