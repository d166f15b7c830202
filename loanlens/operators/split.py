"""Seeded stratified train/test split and class weights.

Each applicant gets a pseudo-random rank key: the first 15 hex digits of
``md5("<seed>:<SK_ID_CURR>")`` read as a number, ties broken by the key, so the
split depends only on the seed and the key, never on partitioning or row
order, and any engine with md5 can reproduce it. Class c takes its quota q_c of test rows: those with the q_c
smallest keys. The cut-off key of each class is found by an exact rank
selection (a sketch bracket, then counts inside it), so no class is ever
gathered into one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.quantiles import values_at_ranks
from loanlens.operators.running import running_sums

TEST_FRACTION = 0.2
SEED = 42
POSITIVE_WEIGHT = 11.38


def holdout_quotas(class_counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ceil(f n) in total, floor shares first, then one
    each to the largest remainders (a tie goes to the smaller class label)."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = math.ceil(Fraction(repr(test_fraction)) * n)
    base = {c: (t * k) // n for c, k in class_counts.items()}
    left = t - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def rank_key(seed: int = SEED, key: str = "SK_ID_CURR") -> F.Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def stratified_split(df: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR",
                     test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """(key, label, is_test) with exact per-class test quotas."""
    base = df.select(key, label, rank_key(seed, key).alias("_h")).persist()
    counts = {r[label]: r["count"] for r in base.groupBy(label).count().collect()}
    quotas = holdout_quotas(counts, test_fraction)
    cond = F.lit(False)
    for cls, q in quotas.items():
        if q <= 0:
            continue
        in_class = F.col(label) == F.lit(cls)
        sub = base.where(in_class)
        cut = values_at_ranks(sub, "_h", [q - 1])[q - 1]
        # Rows with a smaller hash are in; at the cut-off hash (rarely more than
        # one row) the smallest keys fill the quota.
        below = sub.where(F.col("_h") < F.lit(cut)).count()
        ties = [r[key] for r in sub.where(F.col("_h") == F.lit(cut)).select(key).orderBy(key).collect()]
        last_key = ties[q - below - 1]
        chosen = (F.col("_h") < F.lit(cut)) | ((F.col("_h") == F.lit(cut)) & (F.col(key) <= F.lit(last_key)))
        cond = cond | (in_class & chosen)
    return base.select(key, label, cond.alias("is_test"))


def stratified_folds(df: DataFrame, folds: int = 5, label: str = "TARGET", key: str = "SK_ID_CURR",
                     seed: int = SEED) -> DataFrame:
    """(key, label, fold): each class dealt in turn to folds 0, 1, ... in the order of its rank
    keys, so sizes within a class differ by one at most. Any number of rows."""
    ranked = df.select(key, label, rank_key(seed, key).alias("_rank"), F.lit(1).alias("_one"))
    dealt = running_sums(ranked, ["_rank", key], ["_one"], within=[label])
    return dealt.select(key, label, (F.col("before__one") % folds).cast("bigint").alias("fold"))


def class_weight(label: F.Column, positive_weight: float = POSITIVE_WEIGHT) -> F.Column:
    """positive_weight for label 1, else 1.0."""
    return F.when(label == 1, F.lit(positive_weight)).otherwise(F.lit(1.0))
