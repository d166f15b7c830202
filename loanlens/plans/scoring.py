"""Scoring requests with the saved default model.

The model, its manifest and the leaf tables for explanations are loaded once
per job; each request row is then validated, aligned onto the manifest,
scored, labelled and explained by narrow, per-row steps (a JVM projection,
and two Arrow batch functions), so a batch and a stream
run the same plan. Its only shuffle deals the requests to all cores, as
explaining one takes about a millisecond.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import attribution as A
from loanlens.operators import requests as R
from loanlens.operators.boosting import Trees, probability
from loanlens.operators.importance import reasons_array
from loanlens.plans.training import DEFAULT_SETTINGS, TreeSettings, saved_scoring_model
from loanlens.sources.tables import read_table
from loanlens.storage import new_run_dir, spread

SCORED_COLUMNS = ["request_id", "received_at", "probability", "risk_label", "message", "reasons"]


@dataclass
class ScoringModel:
    """A loaded model with its manifest and its leaf tables, broadcast once."""

    model: Trees
    names: list[str]
    tables: Broadcast


def load_scoring_model(spark: SparkSession, tables_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> ScoringModel:
    """The saved final model of these inputs with its manifest and leaf tables."""
    saved = saved_scoring_model(spark, tables_dir, settings)
    trees, names = Trees.load(spark, f"{saved['run']}/model"), saved["features"]
    return ScoringModel(trees, names, A.share(spark, A.leaf_tables(trees.nodes(), len(names), trees.depth)))


def score_requests(valid: DataFrame, scoring: ScoringModel) -> DataFrame:
    """Probability, label, message and top-ten reasons of each valid request row."""
    rows = spread(valid).select("request_id", "received_at", R.feature_vector(scoring.names).alias("features"))
    with_prob = rows.withColumn("probability", probability(scoring.model))
    joined = A.attribution_arrays(with_prob, scoring.tables, key=["request_id", "received_at", "probability"])
    p = F.col("probability")
    return joined.select("request_id", "received_at", p.alias("probability"), R.risk_label(p).alias("risk_label"),
                         R.risk_message(p).alias("message"),
                         reasons_array(F.col("attributions"), scoring.names).alias("reasons"))


def requests_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request checked against the form's ranges; valid rows and the
    quarantine (with the failing inputs) are written to a fresh run folder."""
    checked = R.validated(requests_frame(spark, tables_dir)).persist()
    run = new_run_dir(spark, "requests", "validated")
    checked.where("valid").drop("valid", "reason").write.parquet(f"{run}/valid")
    checked.where("NOT valid").write.parquet(f"{run}/quarantine")
    return checked.select("request_id", "received_at", "valid", "reason")


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.validated(requests_frame(spark, tables_dir)).where("valid")


def request_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five affordability ratios of every valid request row."""
    return valid_requests(spark, tables_dir).select("request_id", "received_at", *R.request_ratio_columns())


def align_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve form inputs of every valid request row as (feature, value)."""
    return R.aligned_inputs(valid_requests(spark, tables_dir))


def score_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, score, label and explain a table of requests with the saved model;
    writes the scored rows and the quarantine to a fresh run folder."""
    scoring = load_scoring_model(spark, tables_dir)
    checked = R.validated(requests_frame(spark, tables_dir)).persist()
    run = new_run_dir(spark, "requests", "scored")
    checked.where("NOT valid").write.parquet(f"{run}/quarantine")
    score_requests(checked.where("valid"), scoring).write.parquet(f"{run}/scored")
    return spark.read.parquet(f"{run}/scored").select(*SCORED_COLUMNS)
