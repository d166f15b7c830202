"""Rankings built from per-row, per-feature attributions.

All work on the long form (key, feature, attribution): global importance is a
grouped mean (map-side combined, one row per feature afterwards), so the
ranking window only ever holds one row per feature; per-row reasons sort each
row's own attribution array, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IMPORTANCE_CUTOFF = 0.001
TOP_FEATURES = 20
TOP_REASONS = 10


def feature_importance(attributions: DataFrame) -> DataFrame:
    """(feature, importance, rank): mean |attribution| over all rows of a
    feature, ranked descending; a tie goes to the smaller name."""
    imp = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("importance"))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return imp.select("feature", "importance", rank.cast("bigint").alias("rank"))


def importance_of_arrays(arrays: DataFrame, names: list[str]) -> DataFrame:
    """As ``feature_importance``, from one ``attributions`` array a row: each task adds up the
    arrays' absolute values and sends one number for each feature."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, np.zeros(len(names))
        for batch in batches:
            rows += len(batch)
            total += np.abs(batch.column(0).flatten().to_numpy().reshape(len(batch), -1)).sum(axis=0) if len(batch) else 0.0
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total), pa.array([rows] * len(names))],
                                         names=["feature", "total", "rows"])

    summed = arrays.select("attributions").mapInArrow(add, "feature string, total double, rows long").groupBy("feature").agg(
        F.try_divide(F.sum("total"), F.sum("rows")).alias("importance"))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return summed.select("feature", "importance", rank.cast("bigint").alias("rank"))


def weak_features(importance: DataFrame, cutoff: float = IMPORTANCE_CUTOFF) -> DataFrame:
    """Features whose importance is strictly below the cut-off."""
    return importance.where(F.col("importance") < F.lit(cutoff)).select("feature", "importance")


def top_features(importance: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """(rank, feature, importance) of the k most important features."""
    return importance.where(F.col("rank") <= k).select("rank", "feature", "importance")


def attribution_spread(long: DataFrame, top: DataFrame) -> DataFrame:
    """Each row's value beside its attribution for the top features.

    ``long`` holds (SK_ID_CURR, feature, value, attribution) side by side, so
    no large join is needed; ``top`` has at most k rows, a bound fixed by k,
    so it is broadcast for the semi-join.
    """
    chosen = F.broadcast(top.select("feature"))
    return long.join(chosen, "feature", "left_semi").select("SK_ID_CURR", "feature", "value", "attribution")


def _by_strength(x: Column, y: Column) -> Column:
    ax, ay = F.abs(x["attribution"]), F.abs(y["attribution"])
    return (F.when(ax > ay, -1).when(ax < ay, 1)
            .when(x["feature"] < y["feature"], -1).when(x["feature"] > y["feature"], 1).otherwise(0))


def reasons_array(attributions: Column, names: list[str], k: int = TOP_REASONS) -> Column:
    """The k (feature, attribution) pairs of largest |attribution| of one row,
    descending, a tie going to the smaller name; sign kept."""
    pairs = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("feature"), attributions.alias("attribution"))
    named = F.transform(pairs, lambda p: F.struct(p["feature"].alias("feature"), p["attribution"].alias("attribution")))
    return F.slice(F.array_sort(named, _by_strength), 1, k)


def top_reasons(arrays: DataFrame, names: list[str], k: int = TOP_REASONS, key: str = "SK_ID_CURR") -> DataFrame:
    """(key, rank, feature, attribution) for the k strongest features of every row."""
    return (arrays.select(key, F.posexplode(reasons_array(F.col("attributions"), names, k)).alias("pos", "r"))
            .select(key, (F.col("pos") + 1).cast("bigint").alias("rank"), "r.feature", "r.attribution"))
