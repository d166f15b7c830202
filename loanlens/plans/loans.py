"""How each earlier loan was repaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import days_payment_diff
from loanlens.sources.tables import read_raw, read_table

LOAN = "SK_ID_PREV"


def loan_repayment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each earlier application with its payments and monthly balances.

    The three history tables are stacked, reduced to one row for each loan in a single
    aggregation, whatever their number for a loan, and joined to the loans, which are
    shuffled once to meet them. Histories of unknown loans fall away."""
    payments = read_table(spark, tables_dir, "installment_payments",
                          [LOAN, "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT"]).select(
        LOAN, F.lit(True).alias("payment"), days_payment_diff().alias("late"), F.col("AMT_PAYMENT").alias("paid"))
    months = [read_table(spark, tables_dir, t, [LOAN, "SK_DPD"]).select(LOAN, F.lit(True).alias("month"), F.col("SK_DPD").alias("dpd"))
              for t in ("pos_cash_months", "card_months")]
    history = payments.unionByName(months[0].unionByName(months[1]), allowMissingColumns=True).where(F.col(LOAN).isNotNull())
    totals = history.groupBy(LOAN).agg(
        F.count("payment").alias("payments"), F.count_if(F.col("late") > 0).alias("late_payments"),
        F.max("late").alias("max_days_late"), F.sum("paid").alias("amount_paid"), F.count("month").alias("months"),
        F.count_if(F.col("dpd") > 0).alias("months_overdue"), F.max("dpd").alias("max_dpd"))
    loans = read_raw(spark, tables_dir, "prior_applications", [LOAN, "SK_ID_CURR", "NAME_CONTRACT_STATUS"])
    none = F.lit(0).cast("long")
    return loans.join(totals, LOAN, "left").select(
        *loans.columns, *[F.coalesce(c, none).alias(c) for c in ("payments", "late_payments")], "max_days_late",
        F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid"),
        *[F.coalesce(c, none).alias(c) for c in ("months", "months_overdue")], "max_dpd")
