"""Ingest jobs: typed, normalised copies of the raw tables.

Each job reads a table under its declared schema, turns NaN and missing
tokens into NULL, and writes the typed table into a fresh run folder under
the storage root. The applicant job also quarantines rows whose key or label
cannot be trusted; the history jobs keep every row (the roll-ups decide how to
treat null, unknown and repeated keys) and report on them instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.schemas import HISTORY_TABLES, SCHEMAS
from loanlens.sources.tables import read_raw, read_table
from loanlens.storage import new_run_dir

KEY = "SK_ID_CURR"


def applicant_rejection_reason(df: DataFrame) -> DataFrame:
    """The applicant rows with a ``reason`` column: NULL when the row is
    accepted, else why it is rejected (null key, repeated key, bad label).

    Repeated keys are found by a keyed count with map-side combining, joined
    back to the rows. Adaptive execution broadcasts the repeated keys if they
    are few, and splits the rows of a very frequent key otherwise.
    """
    repeated = (df.where(F.col(KEY).isNotNull()).groupBy(KEY).count()
                .where(F.col("count") > 1).select(KEY, F.lit(True).alias("_repeated")))
    flagged = df.join(repeated, on=KEY, how="left")
    reason = (F.when(F.col(KEY).isNull(), F.lit("null SK_ID_CURR"))
              .when(F.col("_repeated"), F.lit("repeated SK_ID_CURR"))
              .when(~F.coalesce(F.col("TARGET").isin(0, 1), F.lit(False)), F.lit("TARGET not 0 or 1")))
    return flagged.select(*df.columns, reason.alias("reason"))


def accepted_applicants(df: DataFrame) -> DataFrame:
    """Applicant rows with a non-null, unique key and a 0/1 label."""
    return applicant_rejection_reason(df).where(F.col("reason").isNull()).drop("reason")


def scorable_applicants(df: DataFrame) -> DataFrame:
    """Applicant rows with a non-null, unique key, whatever their label."""
    return applicant_rejection_reason(df.withColumn("TARGET", F.lit(0))).where(F.col("reason").isNull()).drop(
        "reason", "TARGET")


def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of all columns. Spark's hashes skip NULLs, so their places are hashed as well."""
    gaps = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    return [F.xxhash64(gaps, *df.columns).alias("_a"), F.xxhash64(F.lit(1), gaps, *reversed(df.columns)).alias("_b")]


def row_key_report(df: DataFrame, key: str) -> DataFrame:
    """One row of counts for a table with one row a key: rows with a null key, and rows that repeat one."""
    per_key = df.groupBy(key).count()
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")
    return per_key.agg(total(F.when(F.col(key).isNull(), F.col("count"))).alias(f"null_{key}_rows"),
                       total(F.when(F.col(key).isNotNull(), F.col("count") - 1)).alias(f"repeated_{key}_rows"))


def history_report(df: DataFrame, applicant_keys: DataFrame, source: str,
                   n_applicants: int | None = None) -> DataFrame:
    """One row of key and repeat counts for a history table.

    total_rows, null_key_rows, orphan_rows (non-null keys unknown to the
    applicants), repeated_rows (rows minus distinct rows; null equals null and
    NaN equals NaN, as in Spark grouping) and the number of applicants with and
    without rows in the source. The table is reduced to its distinct rows with
    their multiplicities and then to one row per key (both map-side combined)
    before the join with the applicant keys, so a hot key never skews a task.
    Only keys and 128-bit digests of rows are shuffled.
    """
    if n_applicants is None:
        n_applicants = applicant_keys.where(F.col(KEY).isNotNull()).select(KEY).distinct().count()
    keys = applicant_keys.where(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("_k"), F.lit(True).alias("_known")).distinct()
    grouped = df.groupBy(KEY, *row_digest(df)).agg(F.count(F.lit(1)).alias("_n"))
    # One row per key before the join, so a key holding many rows costs one row.
    per_key = grouped.groupBy(KEY).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    joined = per_key.join(keys, per_key[KEY] == keys["_k"], "left")
    known = F.col("_known").isNotNull()
    out = joined.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("_rows")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(F.col(KEY).isNotNull() & ~known, F.col("_rows")).otherwise(0)).alias("orphan_rows"),
        F.count_if(known).alias("applicants_covered"),
    )
    return out.select(F.lit(source).alias("source"),
                      F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                      F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
                      F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                      (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                      .alias("repeated_rows"),
                      F.col("applicants_covered").cast("bigint").alias("applicants_covered"),
                      (F.lit(n_applicants) - F.col("applicants_covered")).cast("bigint").alias("applicants_without"))


def history_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history table: rows, null keys, orphan keys, exact repeats and applicant coverage.

    Repeats are judged on the stored values, where NaN and NULL differ.
    """
    keys = read_table(spark, tables_dir, "applicants", [KEY])
    n_applicants = keys.where(F.col(KEY).isNotNull()).select(KEY).distinct().count()
    out = None
    for name in HISTORY_TABLES:
        rep = history_report(read_raw(spark, tables_dir, name), keys, name, n_applicants)
        out = rep if out is None else out.unionByName(rep)
    return out


def _write(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def ingest_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed applicant table with bad keys and labels quarantined.

    Writes ``accepted``, ``quarantine`` (rows with a reason) and ``report``
    (row, null and rejection counts) into a fresh run folder and returns the
    accepted table read back from storage.
    """
    run = new_run_dir(spark, "ingest", "applicants")
    flagged = applicant_rejection_reason(read_table(spark, tables_dir, "applicants")).persist()
    _write(flagged.where(F.col("reason").isNull()).drop("reason"), f"{run}/accepted")
    _write(flagged.where(F.col("reason").isNotNull()), f"{run}/quarantine")
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in SCHEMAS["applicants"].fieldNames()]
    report = flagged.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"), *nulls)
    _write(report.coalesce(1), f"{run}/report")
    flagged.unpersist()
    return spark.read.schema(SCHEMAS["applicants"]).parquet(f"{run}/accepted")


def ingest_history(spark: SparkSession, tables_dir: str, name: str, row_key: str | None = None) -> DataFrame:
    """Typed copy of one history table, every row kept, with a key report.

    Writes ``table``, ``report`` and, for a table with a ``row_key``, ``row_key_report`` into a fresh run folder and returns the
    typed table read back from storage.
    """
    run = new_run_dir(spark, "ingest", name)
    typed = read_table(spark, tables_dir, name)
    _write(typed, f"{run}/table")
    stored = spark.read.schema(SCHEMAS[name]).parquet(f"{run}/table")
    keys = read_table(spark, tables_dir, "applicants", [KEY])
    _write(history_report(stored, keys, name).coalesce(1), f"{run}/report")
    if row_key:
        _write(row_key_report(stored, row_key), f"{run}/row_key_report")
    return stored


def ingest_bureau_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_history(spark, tables_dir, "bureau_credits")


def ingest_prior_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_history(spark, tables_dir, "prior_applications", row_key="SK_ID_PREV")


def ingest_installment_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_history(spark, tables_dir, "installment_payments")


def ingest_pos_cash_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_history(spark, tables_dir, "pos_cash_months")


def ingest_card_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_history(spark, tables_dir, "card_months")
