"""The training feature table: one row per applicant with every feature.

The table is stored as (SK_ID_CURR, TARGET, features array<double>) plus a
manifest of the feature names in array order. An array keeps ~200 features in
one column (whole-stage code generation stops at 100 fields) and keeps names
that differ only in case apart, which Spark column names cannot.

Plan shape: the fitted cleaning is a single projection; the five roll-ups
each shuffle once on SK_ID_CURR and the applicant side is shuffled once for
the joins, which reuse the roll-ups' partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import cleaning as C
from loanlens.operators import partials as PT
from loanlens.operators import profiles as P
from loanlens.operators.stages import ApplicantFeaturesModel, without_nulls
from loanlens.plans import histories as H
from loanlens.plans.applicants import accepted_applicants, fit_applicant_cleaning
from loanlens.sources.schemas import HISTORY_TABLES
from loanlens.sources.tables import csv_path, table_path
from loanlens.storage import fingerprint, new_run_dir, path_exists, read_marker, storage_root, write_marker

KEY = C.KEY
LABEL = C.LABEL


@dataclass
class FeatureTable:
    """A built feature table: rows, feature names in array order, and the
    fitted stage that made them."""

    rows: DataFrame
    names: list[str]
    model: ApplicantFeaturesModel
    path: str | None = None


def uncapped_profiles(spark: SparkSession, tables_dir: str) -> tuple[list[DataFrame], DataFrame]:
    """The five roll-ups, days overdue not yet capped, and the bureau applicants' raw totals
    that the caps are learned from."""
    bureau = PT.partials("bureau", H.bureau_frame(spark, tables_dir)).persist()
    rest = [H.previous_profile, H.installment_profile, H.pos_cash_profile, H.card_profile]
    return [PT.finish("bureau", bureau), *[f(spark, tables_dir) for f in rest]], PT.bureau_raw_totals(bureau)


def applicant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted applicants with all their columns and uncapped history features, as the model's stages take them."""
    return P.attach_histories(accepted_applicants(spark, tables_dir), uncapped_profiles(spark, tables_dir)[0])


def build_features(spark: SparkSession, tables_dir: str, encoding: C.Encoding = C.Encoding()) -> FeatureTable:
    """Fit the cleaning on all accepted applicants and build the feature rows (lazy)."""
    applicants, stats = fit_applicant_cleaning(spark, tables_dir, encoding)
    profiles, totals = uncapped_profiles(spark, tables_dir)
    model = ApplicantFeaturesModel.of(stats, P.overdue_caps(totals, known_rows=totals.count()))
    rows = model.transform(P.attach_histories(applicants, profiles)).select(KEY, LABEL, "features")
    return FeatureTable(rows, model.names(), model)


def write_feature_table(spark: SparkSession, table: FeatureTable, folder: str) -> FeatureTable:
    """Store rows, manifest and statistics under ``folder``; the marker file
    ``_COMPLETE`` is written last, so a half-written folder is never used."""
    table.rows.write.parquet(f"{folder}/rows")
    write_manifest(spark, table.names, f"{folder}/manifest")
    table.model.save(f"{folder}/model")
    write_marker(spark, f"{folder}/_COMPLETE", {"features": len(table.names)})
    return load_feature_table(spark, folder)


def load_feature_table(spark: SparkSession, folder: str) -> FeatureTable:
    names = [r["feature"] for r in read_manifest(spark, f"{folder}/manifest").orderBy("position").collect()]
    return FeatureTable(spark.read.parquet(f"{folder}/rows"), names, ApplicantFeaturesModel.load(f"{folder}/model"), folder)


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    names = ("applicants", *HISTORY_TABLES)
    return fingerprint(spark, [table_path(tables_dir, t) for t in names] + [csv_path(tables_dir, t) for t in names])


def stored_features(spark: SparkSession, tables_dir: str) -> FeatureTable:
    """The feature table of these inputs, built once and reused while the
    input files are unchanged (matched by name, size and modification time)."""
    folder = f"{storage_root(spark)}/features/{input_fingerprint(spark, tables_dir)}"
    if path_exists(spark, f"{folder}/_COMPLETE"):
        return load_feature_table(spark, read_marker(spark, f"{folder}/_COMPLETE")["build"])
    attempt = f"{folder}-build-{new_run_dir(spark).rsplit('/', 1)[-1]}"
    table = write_feature_table(spark, build_features(spark, tables_dir), attempt)
    # Publish the finished build under the input's fingerprint; a concurrent
    # build that got there first wins and this one is simply not referenced.
    if write_marker(spark, f"{folder}/_COMPLETE", {"build": attempt}):
        return table
    return load_feature_table(spark, read_marker(spark, f"{folder}/_COMPLETE")["build"])


def write_manifest(spark: SparkSession, names: list[str], path: str) -> None:
    rows = [(i, n) for i, n in enumerate(names)]
    spark.createDataFrame(rows, "position bigint, feature string").coalesce(1).write.json(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("position bigint, feature string").json(path)


def long_features(rows: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """One row per applicant and feature from the feature array (narrow)."""
    name_array = F.array(*[F.lit(n) for n in names])
    return (rows.select(*keep, F.posexplode("features").alias("pos", "value"))
            .select(*keep, F.element_at(name_array, F.col("pos") + 1).alias("feature"), "value"))


def build_feature_table(spark: SparkSession, tables_dir: str, encoding: C.Encoding = C.Encoding()) -> DataFrame:
    """From the six raw tables to one training row per applicant, stored; returned as
    (SK_ID_CURR, TARGET, feature, value) rows. ``encoding`` names the text columns to encode."""
    table = write_feature_table(spark, build_features(spark, tables_dir, encoding), new_run_dir(spark, "features", "built"))
    return long_features(table.rows, table.names, [KEY, LABEL])


def manifest_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ordered feature list of the feature table and read it back as (position, feature)."""
    table = stored_features(spark, tables_dir)
    path = new_run_dir(spark, "manifest")
    write_manifest(spark, table.names, path)
    back = read_manifest(spark, path)
    got = [r["feature"] for r in back.orderBy("position").collect()]
    if got != table.names:
        raise RuntimeError("manifest read back differs from the one written")
    return back


def assembled(rows: DataFrame) -> DataFrame:
    """(SK_ID_CURR, features with NULL as 0, label)."""
    return rows.select(KEY, without_nulls().alias("features"), F.col(LABEL).alias("label"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fixed-order numeric vector and label per applicant, ready for training."""
    return assembled(stored_features(spark, tables_dir).rows)
