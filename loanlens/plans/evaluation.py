"""Jobs that split applicants for training and weight the classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.split import POSITIVE_WEIGHT, SEED, TEST_FRACTION, class_weight
from loanlens.operators.split import stratified_split as split_rows
from loanlens.plans.applicants import accepted_applicants


def stratified_split(spark: SparkSession, tables_dir: str, test_fraction: float = TEST_FRACTION,
                     seed: int = SEED) -> DataFrame:
    """Seeded 80/20 split of the applicants that keeps each class's share (SK_ID_CURR, TARGET, is_test)."""
    return split_rows(accepted_applicants(spark, tables_dir).select("SK_ID_CURR", "TARGET"),
                      test_fraction=test_fraction, seed=seed)


def class_weights(spark: SparkSession, tables_dir: str, positive_weight: float = POSITIVE_WEIGHT) -> DataFrame:
    """Row weights that make each defaulter count ``positive_weight`` times as much."""
    df = accepted_applicants(spark, tables_dir)
    return df.select("SK_ID_CURR", "TARGET", class_weight(F.col("TARGET"), positive_weight).alias("weight"))
