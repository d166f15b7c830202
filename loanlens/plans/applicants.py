"""Jobs over the applicant table: missing-value profile, sparse-column drop,
filling, capping, sentinel repair, encodings, ratios and the full cleaning.

Each job takes the folder holding the tables and returns a lazy DataFrame;
statistics are computed with global aggregations and applied as literals.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import ratio_or_null, years_from_days
from loanlens.operators import cleaning as C
from loanlens.operators.quantiles import order_statistics, sketch_quantiles
from loanlens.sources import ingest
from loanlens.sources.tables import read_raw, read_table
from loanlens.storage import new_run_dir, stored

KEY = C.KEY
LABEL = C.LABEL
# Rank tolerance of the sketch-based quantile jobs, as a fraction of the row count.
SKETCH_RANK_ERROR = 0.001


def _applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applicants")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction of missing cells in every applicant column."""
    return C.null_profile(read_raw(spark, tables_dir, "applicants"))


def drop_sparse_columns(spark: SparkSession, tables_dir: str, threshold: float = C.MISSING_THRESHOLD) -> DataFrame:
    """Which applicant columns are kept (missing fraction at most the
    threshold); writes the applicant table without the dropped ones."""
    raw = read_raw(spark, tables_dir, "applicants")
    rows = C.null_profile(raw).collect()
    dropped = set(C.sparse_columns(rows, threshold))
    run = new_run_dir(spark, "applicants", "narrowed")
    raw.select(*[c for c in raw.columns if c not in dropped]).write.parquet(run)
    decided = [(r["column"], float(r["null_fraction"]), r["column"] not in dropped) for r in rows]
    return spark.createDataFrame(decided, "column string, null_fraction double, kept boolean")


def _numeric_targets(df: DataFrame) -> list[str]:
    return C.numeric_columns(df)


def _with_numeric_fill(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    out = []
    for c in df.columns:
        if c in fills:
            v = F.col(c).cast("double")
            out.append((v if fills[c] is None else F.coalesce(v, F.lit(float(fills[c])))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric applicant columns as DOUBLE with gaps filled by the column's exact median."""
    df = _applicants(spark, tables_dir)
    targets = _numeric_targets(df)
    return _with_numeric_fill(df, C.exact_median_values(df, targets, known_rows=df.count()))


def impute_median_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As impute_median, with each fill value an approximate median from a
    fixed-memory sketch (rank within 0.001 n of n / 2), for very large tables."""
    df = _applicants(spark, tables_dir)
    targets = _numeric_targets(df)
    accuracy = int(2.0 / SKETCH_RANK_ERROR)
    return _with_numeric_fill(df, sketch_quantiles(df, targets, 0.5, accuracy=accuracy))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text applicant columns with gaps filled by the most frequent value
    (smallest in code-point order on a tie)."""
    df = _applicants(spark, tables_dir)
    strings = [c for c in C.string_columns(df)]
    modes, _ = C.modes_and_levels(df, strings, [])[0]
    return df.select(*[(F.coalesce(F.col(c), F.lit(modes[c])) if modes.get(c) is not None else F.col(c)).alias(c)
                       for c in df.columns])


def cap_percentile(spark: SparkSession, tables_dir: str, p: float = C.CAP_PERCENTILE) -> DataFrame:
    """Income, credit and annuity with values above their exact p-quantile lowered to it."""
    df = read_table(spark, tables_dir, "applicants", [KEY, *C.CAPPED_COLUMNS])
    stats = order_statistics(df, C.CAPPED_COLUMNS, p, known_rows=df.count())
    return df.select(KEY, *[C.capped(F.col(c), stats[c].linear()).alias(c) for c in C.CAPPED_COLUMNS])


def cap_percentile_sketch(spark: SparkSession, tables_dir: str, p: float = C.CAP_PERCENTILE) -> DataFrame:
    """As cap_percentile, with caps from a fixed-memory quantile sketch (rank
    within 0.001 n of p n), for tables too large for an exact quantile."""
    df = read_table(spark, tables_dir, "applicants", [KEY, *C.CAPPED_COLUMNS])
    caps = sketch_quantiles(df, C.CAPPED_COLUMNS, p, accuracy=int(2.0 / SKETCH_RANK_ERROR))
    return df.select(KEY, *[C.capped(F.col(c), caps[c]).alias(c) for c in C.CAPPED_COLUMNS])


def _employment_median(df: DataFrame) -> float | None:
    frame = df.select(F.when(F.col("DAYS_EMPLOYED") != C.EMPLOYMENT_SENTINEL, F.col("DAYS_EMPLOYED")).alias("d"))
    return order_statistics(frame, ["d"], 0.5, known_rows=frame.count())["d"].midpoint()


def _repaired_days(median: float | None):
    days = F.col("DAYS_EMPLOYED").cast("double")
    sentinel = F.col("DAYS_EMPLOYED") == C.EMPLOYMENT_SENTINEL
    return F.when(sentinel, F.lit(median).cast("double")).otherwise(days)


def repair_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAYS_EMPLOYED with the 'not employed' sentinel replaced by the median of
    the other present values, and a 0/1 flag of where it was."""
    df = read_table(spark, tables_dir, "applicants", [KEY, "DAYS_EMPLOYED"])
    median = _employment_median(df)
    flag = F.coalesce((F.col("DAYS_EMPLOYED") == C.EMPLOYMENT_SENTINEL).cast("bigint"), F.lit(0).cast("bigint"))
    return df.select(KEY, _repaired_days(median).alias("DAYS_EMPLOYED"), flag.alias("DAYS_EMPLOYED_ANOMALY"))


def age_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant age in fractional years."""
    df = read_table(spark, tables_dir, "applicants", [KEY, "DAYS_BIRTH"])
    return df.select(KEY, years_from_days(F.col("DAYS_BIRTH")).alias("age"))


def employed_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment tenure in fractional years after the sentinel is repaired."""
    df = read_table(spark, tables_dir, "applicants", [KEY, "DAYS_EMPLOYED"])
    return df.select(KEY, years_from_days(_repaired_days(_employment_median(df))).alias("EMPLOYED_YEARS"))


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven categorical columns as the 0-based rank of their text among the
    column's sorted distinct texts; a missing value ranks as the text 'nan'.

    Ranks are joined to the rows, so a column may have any number of texts."""
    df = read_table(spark, tables_dir, "applicants", [KEY, *C.LABEL_ENCODED])
    codes = stored(C.category_codes(df, C.LABEL_ENCODED, missing_as=C.MISSING_LEVEL), "codes")
    for i, c in enumerate(C.LABEL_ENCODED):
        own = codes.where(F.col("c") == i).select(F.col("v").alias(f"text_{i}"), F.col("code").alias(f"code_{i}"))
        df = df.join(own, F.coalesce(c, F.lit(C.MISSING_LEVEL)) == F.col(f"text_{i}"), "left")
    return df.select(KEY, *[F.col(f"code_{i}").alias(c) for i, c in enumerate(C.LABEL_ENCODED)])


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(applicant, dummy, 0/1) for every level but the first of eight categorical columns."""
    df = read_table(spark, tables_dir, "applicants", [KEY, *C.ONE_HOT])
    levels = C.value_counts(df, C.ONE_HOT, [F.lit(True)]).groupBy("c").agg(F.sort_array(F.collect_list("v")).alias("levels"))
    cells = df.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(i).alias("c"), F.lit(c).alias("name"), F.col(c).alias("value")) for i, c in enumerate(C.ONE_HOT)])))
    return cells.join(levels, "c").select(KEY, "name", "value", F.explode(F.expr("slice(levels, 2, size(levels))")).alias("level")).select(
        KEY, F.concat_ws("_", "name", "level").alias("dummy"),
        F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def applicant_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five affordability ratios from the applicant's own values (no filling or capping)."""
    df = read_table(spark, tables_dir, "applicants",
                    [KEY, "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED"])
    median = _employment_median(df)
    df = df.select("*", years_from_days(F.col("DAYS_BIRTH")).alias("age"),
                   years_from_days(_repaired_days(median)).alias("EMPLOYED_YEARS"))
    return df.select(KEY, *ratio_columns())


def ratio_columns():
    """The five ratios; NULL on a missing operand or a zero denominator."""
    c = F.col
    return [
        ratio_or_null(c("AMT_CREDIT"), c("AMT_INCOME_TOTAL")).alias("CREDIT_INCOME_RATIO"),
        ratio_or_null(c("AMT_ANNUITY"), c("AMT_INCOME_TOTAL")).alias("ANNUITY_INCOME_RATIO"),
        ratio_or_null(c("AMT_CREDIT"), c("AMT_ANNUITY")).alias("CREDIT_TERM"),
        ratio_or_null(c("EMPLOYED_YEARS"), c("age")).alias("DAYS_EMPLOYED_RATIO"),
        ratio_or_null(c("age"), c("AMT_INCOME_TOTAL")).alias("AGE_INCOME_RATIO"),
    ]


def accepted_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants with a usable key and label, every column of the table included."""
    return ingest.accepted_applicants(read_table(spark, tables_dir, "applicants", undeclared=True))


def fit_applicant_cleaning(spark: SparkSession, tables_dir: str,
                           encoding: C.Encoding = C.Encoding()) -> tuple[DataFrame, C.CleaningStats]:
    """Accepted applicants and the cleaning statistics fitted on all of them."""
    df = accepted_applicants(spark, tables_dir).persist()
    return df, C.fit_cleaning(df, known_rows=df.count(), encoding=encoding)


def preprocess_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, fully numeric applicant features, one row per applicant and feature.

    Fits the cleaning statistics on the whole table, saves them as JSON and
    writes the wide cleaned table (key, label, feature array) with its feature
    manifest into a fresh run folder.
    """
    from loanlens.plans.features import long_features, write_manifest
    from loanlens.storage import write_marker

    df, stats = fit_applicant_cleaning(spark, tables_dir)
    run = new_run_dir(spark, "applicants", "cleaned")
    write_marker(spark, f"{run}/stats.json", json.loads(stats.to_json()))
    names = stats.feature_names()
    write_manifest(spark, names, f"{run}/manifest")
    C.apply_cleaning(df, stats).write.parquet(f"{run}/table")
    return long_features(spark.read.parquet(f"{run}/table"), names, [KEY])
