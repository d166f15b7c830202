"""Scoring requests: validation against the form's ranges, alignment onto
the model's features, derived ratios and the risk label.

Every step is a per-row projection; scoring a table or a stream of requests
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import percent_two_decimals, ratio_zero_unless_positive

# The form's inputs in order, with their allowed ranges (None: any finite value).
INPUT_RANGES = [
    ("amt_income", None),
    ("amt_credit", None),
    ("amt_annuity", None),
    ("age", (20.0, 70.0)),
    ("employed_years", (0.0, 40.0)),
    ("ext_source_1", (0.0, 1.0)),
    ("ext_source_2", (0.0, 1.0)),
    ("ext_source_3", (0.0, 1.0)),
    ("late_payment_ratio", (0.0, 1.0)),
    ("debt_to_credit_ratio", (0.0, 1.0)),
    ("refused_apps", (0.0, 10.0)),
    ("credit_utilization", (0.0, 1.0)),
]
WHOLE_INPUTS = {"refused_apps"}

# Form input -> model feature it fills.
INPUT_FEATURES = {
    "amt_income": "AMT_INCOME_TOTAL",
    "amt_credit": "AMT_CREDIT",
    "amt_annuity": "AMT_ANNUITY",
    "age": "age",
    "employed_years": "EMPLOYED_YEARS",
    "ext_source_1": "EXT_SOURCE_1",
    "ext_source_2": "EXT_SOURCE_2",
    "ext_source_3": "EXT_SOURCE_3",
    "late_payment_ratio": "LATE_PAYMENT_RATIO",
    "debt_to_credit_ratio": "DEBT_TO_CREDIT_RATIO",
    "refused_apps": "REFUSED_APPS",
    "credit_utilization": "MEAN_UTILIZATION_RATIO",
}

HIGH_RISK = "HIGH RISK"
LOW_RISK = "LOW RISK"
RISK_THRESHOLD = 0.5


def input_ok(name: str, bounds: tuple[float, float] | None) -> Column:
    c = F.col(name)
    ok = c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))
    if bounds is not None:
        ok = ok & (c >= F.lit(bounds[0])) & (c <= F.lit(bounds[1]))
    if name in WHOLE_INPUTS:
        ok = ok & (c == F.floor(c))
    return F.coalesce(ok, F.lit(False))


def validated(requests: DataFrame) -> DataFrame:
    """The requests with ``valid`` and ``reason`` (failing inputs joined by ',', NULL when valid)."""
    failing = F.concat_ws(",", *[F.when(~input_ok(n, b), F.lit(n)) for n, b in INPUT_RANGES])
    return requests.withColumn("reason", F.when(failing != "", failing)).withColumn("valid", F.col("reason").isNull())


def request_ratios_by_name() -> dict[str, Column]:
    """The five ratios of a request, 0 unless the denominator is strictly positive."""
    c = F.col
    return {
        "CREDIT_INCOME_RATIO": ratio_zero_unless_positive(c("amt_credit"), c("amt_income")),
        "ANNUITY_INCOME_RATIO": ratio_zero_unless_positive(c("amt_annuity"), c("amt_income")),
        "CREDIT_TERM": ratio_zero_unless_positive(c("amt_credit"), c("amt_annuity")),
        "DAYS_EMPLOYED_RATIO": ratio_zero_unless_positive(c("employed_years"), c("age")),
        "AGE_INCOME_RATIO": ratio_zero_unless_positive(c("age"), c("amt_income")),
    }


def request_ratio_columns() -> list[Column]:
    return [col.alias(name) for name, col in request_ratios_by_name().items()]


def aligned_inputs(valid: DataFrame) -> DataFrame:
    """(request_id, received_at, feature, value) for the twelve form inputs."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(i).cast("double").alias("value"))
                      for i, f in INPUT_FEATURES.items()])
    return valid.select("request_id", "received_at", F.inline(pairs))


def feature_vector(names: list[str]) -> Column:
    """A request's feature array in manifest order: the form inputs and
    ratios where the manifest names them, 0 for every other feature."""
    by_feature = {f: F.col(i).cast("double") for i, f in INPUT_FEATURES.items()}
    by_feature.update(request_ratios_by_name())
    return F.array(*[by_feature.get(n, F.lit(0.0)) for n in names])


def risk_label(probability: Column) -> Column:
    return F.when(probability >= F.lit(RISK_THRESHOLD), F.lit(HIGH_RISK)).otherwise(F.lit(LOW_RISK))


def risk_message(probability: Column) -> Column:
    """'Default Probability: 12.34%' and the risk level on a second line."""
    return F.concat(F.lit("Default Probability: "), percent_two_decimals(probability), F.lit("%\nRisk Level: "),
                    risk_label(probability))
