"""Laws of the ingest jobs."""

import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from loanlens.sources import ingest
from loanlens.sources.missing import normalize_missing
from loanlens.sources.tables import read_raw


def test_applicant_acceptance_counts_and_idempotence(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    raw = read_raw(spark, tables_dir, "applicants")
    flagged = ingest.applicant_rejection_reason(normalize_missing(raw))
    accepted = flagged.where(F.col("reason").isNull()).drop("reason")
    assert accepted.count() + flagged.where(F.col("reason").isNotNull()).count() == raw.count()
    assert accepted.select("SK_ID_CURR").distinct().count() == accepted.count()
    again = ingest.accepted_applicants(normalize_missing(accepted))
    assert_same_rows(again.collect(), accepted.collect())


def test_rejection_reasons(spark):
    # Made-up applicants: a null key, a key seen twice and a label outside 0/1.
    df = spark.createDataFrame([(None, 0), (5, 0), (5, 1), (6, 2), (7, None), (8, 1)], "SK_ID_CURR bigint, TARGET bigint")
    got = sorted((r.SK_ID_CURR or -1, r.reason) for r in ingest.applicant_rejection_reason(df).collect())
    assert got == [(-1, "null SK_ID_CURR"), (5, "repeated SK_ID_CURR"), (5, "repeated SK_ID_CURR"),
                   (6, "TARGET not 0 or 1"), (7, "TARGET not 0 or 1"), (8, None)]


def test_history_ingest_keeps_every_row_and_is_idempotent(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    typed = ingest.ingest_bureau_credits(spark, tables_dir)
    assert typed.count() == read_raw(spark, tables_dir, "bureau_credits").count()
    assert_same_rows(normalize_missing(typed).collect(), typed.collect())


def test_repeats_and_row_keys_are_counted(spark):
    # NULLs in different places make different rows.
    rows = [(1, 5, None), (1, None, 5), (1, None, 5), (None, 1, 1), (1, None, None)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, SK_ID_PREV long, x long")
    keys = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    report = ingest.history_report(df, keys, "made up").first()
    assert (report.total_rows, report.repeated_rows, report.null_key_rows, report.applicants_without) == (5, 1, 1, 1)
    assert tuple(ingest.row_key_report(df.union(df), "SK_ID_PREV").first()) == (6, 2)
