"""How far the inputs of scoring requests have moved from the applicants the model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import years_from_days
from loanlens.operators import profiles as P
from loanlens.operators.requests import INPUT_FEATURES
from loanlens.operators.running import running_sums
from loanlens.plans import histories as H
from loanlens.plans.applicants import employed_years
from loanlens.sources.ingest import accepted_applicants
from loanlens.sources.tables import read_table
from loanlens.storage import stored

DAY_MICROS = 86_400_000_000


def distribution_distance(sample: DataFrame, baseline: DataFrame, group: str) -> DataFrame:
    """(feature, group, distance): the largest gap between the distribution functions of each group's
    values and of the baseline's (the Kolmogorov-Smirnov distance).

    Both tables hold present values (feature, value), the sample with its group. Between two values of
    a group its function is flat and the baseline's can only rise, so the largest gap lies at one of the
    group's values or just below it. Running sums give both functions there; no feature or group is
    sorted in one task."""
    ours = stored(sample.groupBy("feature", group, "value").agg(F.count(F.lit(1)).alias("n")), "drift")
    known = baseline.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("base"))
    values = known.unionByName(ours.select("feature", "value", F.lit(0).cast("long").alias("base"))).groupBy(
        "feature", "value").agg(F.sum("base").alias("base"))
    below = running_sums(values, ["value"], ["base"], within=["feature"])
    total = known.groupBy("feature").agg(F.sum("base").alias("base_total"))
    sizes = ours.groupBy("feature", group).agg(F.sum("n").alias("n_total"))
    placed = running_sums(ours, ["value"], ["n"], within=["feature", group]).join(below, ["feature", "value"]).join(
        total, "feature").join(sizes, ["feature", group])
    gap = lambda n, base: F.abs(n / F.col("n_total") - base / F.col("base_total"))
    before, base_before = F.col("before_n"), F.col("before_base")
    return placed.groupBy("feature", group).agg(F.max(F.greatest(
        gap(before, base_before), gap(before + F.col("n"), base_before + F.col("base")))).alias("distance"))


def _long(df: DataFrame, keep: list[Column], features: dict[str, Column]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), c.cast("double").alias("value")) for n, c in features.items()])
    return df.select(*keep, F.inline(cells))


def baseline_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feature, value) of every accepted applicant for the features that requests fill."""
    given = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
    applicants = accepted_applicants(read_table(spark, tables_dir, "applicants", [P.KEY, "TARGET", "DAYS_BIRTH", *given]))
    profiles = [H.bureau_profile, H.previous_profile, H.installment_profile, H.card_profile]
    rows = P.attach_histories(applicants.join(employed_years(spark, tables_dir), P.KEY),
                              [f(spark, tables_dir) for f in profiles]).withColumn("age", years_from_days(F.col("DAYS_BIRTH")))
    return _long(rows, [], {f: F.col(f) for f in INPUT_FEATURES.values()})


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, feature, requests, missing_share, baseline_missing_share, distance) for each UTC day of arrival
    and each of the twelve inputs. Retries count once; invalid requests count."""
    requests = read_table(spark, tables_dir, "score_requests").dropDuplicates(["request_id"])
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / DAY_MICROS).cast("int"))
    ours = stored(_long(requests, [day.alias("day")], {f: F.col(i) for i, f in INPUT_FEATURES.items()}), "drift")
    known = stored(baseline_values(spark, tables_dir), "drift")
    missing = F.avg(F.col("value").isNull().cast("double"))
    shares = known.groupBy("feature").agg(missing.alias("baseline_missing_share"))
    distance = distribution_distance(ours.where("value is not null"), known.where("value is not null"), "day")
    return ours.groupBy("day", "feature").agg(F.count(F.lit(1)).alias("requests"), missing.alias("missing_share")).join(
        shares, "feature", "left").join(distance, ["feature", "day"], "left").select(
        "day", "feature", "requests", "missing_share", "baseline_missing_share", "distance")
