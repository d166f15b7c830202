"""Jobs over the history tables: row-level gaps and ratios, the five
per-applicant roll-ups, and their attachment to the applicant table.

Each job takes the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.columns import amt_payment_diff, credit_app_ratio, days_payment_diff, utilization_ratio
from loanlens.operators import partials as PT
from loanlens.operators import profiles as P
from loanlens.sources.tables import read_table


def payment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days late and amount short of every instalment row (negative when early or overpaid)."""
    inst = read_table(spark, tables_dir, "installment_payments",
                      ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                       "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"])
    return inst.select("SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER",
                       days_payment_diff().alias("DAYS_PAYMENT_DIFF"), amt_payment_diff().alias("AMT_PAYMENT_DIFF"))


def granted_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit granted over credit asked for, per earlier application."""
    prev = read_table(spark, tables_dir, "prior_applications",
                      ["SK_ID_PREV", "SK_ID_CURR", "AMT_APPLICATION", "AMT_CREDIT"])
    return prev.select("SK_ID_PREV", "SK_ID_CURR", credit_app_ratio().alias("CREDIT_APP_RATIO"))


def card_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance over credit limit of every credit-line month, unbounded."""
    card = read_table(spark, tables_dir, "card_months",
                      ["SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"])
    return card.select("SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", utilization_ratio().alias("UTILIZATION_RATIO"))


def bureau_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bureau_credits", P.BUREAU_COLUMNS)


def previous_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_applications", P.PREVIOUS_COLUMNS)


def installment_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "installment_payments", P.INSTALLMENT_COLUMNS)


def pos_cash_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_cash_months", P.POS_CASH_COLUMNS)


def card_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_months", P.CARD_COLUMNS)


def bureau_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, arrears and exposure per applicant from bureau credits."""
    return P.bureau_profile(bureau_frame(spark, tables_dir))


def bureau_debt_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding bureau debt per applicant, floored at 0, and its ratio to total bureau credit."""
    parts = PT.partials("bureau", bureau_frame(spark, tables_dir))
    return PT.finish("bureau", parts).select(P.KEY, "TOTAL_DEBT_SUM", "DEBT_TO_CREDIT_RATIO")


def bureau_overdue_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and maximum bureau days overdue per applicant, each capped at its
    0.99 quantile over all bureau applicants."""
    parts, caps = P.bureau_partials_and_caps(bureau_frame(spark, tables_dir))
    return PT.finish("bureau", parts, caps).select(P.KEY, "TOTAL_DAYS_OVERDUE", "MAX_DAYS_OVERDUE")


def previous_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes, amounts and recency of earlier applications per applicant."""
    return P.previous_profile(previous_frame(spark, tables_dir))


def installment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness and underpayment of instalments per applicant."""
    return P.installment_profile(installment_frame(spark, tables_dir))


def pos_cash_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days past due and status counts of point-of-sale and cash loan months per applicant."""
    return P.pos_cash_profile(pos_cash_frame(spark, tables_dir))


def card_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances, limits, utilization and arrears of credit-line months per applicant."""
    return P.card_profile(card_frame(spark, tables_dir))


def applicant_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted applicant keys (non-null, unique, with a 0/1 label)."""
    from loanlens.sources.ingest import accepted_applicants

    return accepted_applicants(read_table(spark, tables_dir, "applicants", ["SK_ID_CURR", "TARGET"])).select(P.KEY)


def all_profiles(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [
        bureau_profile(spark, tables_dir),
        previous_profile(spark, tables_dir),
        installment_profile(spark, tables_dir),
        pos_cash_profile(spark, tables_dir),
        card_profile(spark, tables_dir),
    ]


def attach_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 53 history features of the five roll-ups on every applicant, 0 where there is no history."""
    return P.attach_histories(applicant_keys(spark, tables_dir), all_profiles(spark, tables_dir))


def late_payment_by_applicant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how badly each applicant paid instalments late or short,
    for every applicant, 0 in every column for those with no payment rows."""
    return P.attach_histories(applicant_keys(spark, tables_dir), [installment_profile(spark, tables_dir)])


