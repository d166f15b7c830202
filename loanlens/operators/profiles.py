"""Per-applicant roll-ups of the five history tables.

Each roll-up reduces a table to one row of mergeable partials per applicant
(counts, sums and maxima, defined once in ``operators/partials.py``) with a
single ``groupBy(SK_ID_CURR).agg(...)``, then finishes them into features in
a projection. Every partial is algebraic, so Spark combines rows map-side
before the shuffle; an applicant holding a large share of a table costs one
partial row per map task, not one oversized reduce task. The same partials
serve batch roll-ups, the incremental refresh and the streaming profile.

Rules shared by all roll-ups:

* rows with a NULL key are dropped first (they would otherwise form a group);
* an empty aggregate is 0;
* exact repeats and keys unknown to the applicant table all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators import partials as PT
from loanlens.operators.history_names import (
    BUREAU_COLUMNS,
    BUREAU_FEATURES,
    CARD_COLUMNS,
    CARD_FEATURES,
    HISTORY_FEATURES,
    INSTALLMENT_COLUMNS,
    INSTALLMENT_FEATURES,
    KEY,
    POS_CASH_COLUMNS,
    POS_CASH_FEATURES,
    PREVIOUS_COLUMNS,
    PREVIOUS_FEATURES,
    SOURCE_FEATURES,
)
from loanlens.operators.quantiles import exact_quantiles

__all__ = [
    "BUREAU_COLUMNS", "BUREAU_FEATURES", "CARD_COLUMNS", "CARD_FEATURES", "HISTORY_FEATURES", "INSTALLMENT_COLUMNS",
    "INSTALLMENT_FEATURES", "KEY", "POS_CASH_COLUMNS", "POS_CASH_FEATURES", "PREVIOUS_COLUMNS", "PREVIOUS_FEATURES",
    "SOURCE_FEATURES", "OVERDUE_CAP_PERCENTILE", "overdue_caps", "overdue_caps_without", "bureau_partials_and_caps", "bureau_profile",
    "previous_profile", "installment_profile", "pos_cash_profile", "card_profile", "attach_histories",
]

# The 0.99 quantile that caps the two bureau days-overdue totals.
OVERDUE_CAP_PERCENTILE = 0.99


def overdue_caps(raw_totals: DataFrame, p: float = OVERDUE_CAP_PERCENTILE, **kw) -> dict[str, float | None]:
    """The p-quantiles of T and M (RAW_TOTAL_DAYS_OVERDUE, RAW_MAX_DAYS_OVERDUE)
    over every bureau applicant, not only known ones."""
    return overdue_caps_without(raw_totals, [F.lit(True)], p, **kw)[0]


def overdue_caps_without(raw_totals: DataFrame, sets: list[Column], p: float = OVERDUE_CAP_PERCENTILE,
                         **kw) -> list[dict[str, float | None]]:
    """The caps of several sets of bureau applicants, given by conditions that are never NULL, in the same passes."""
    names = ["TOTAL_DAYS_OVERDUE", "MAX_DAYS_OVERDUE"]
    masked = {f"{k}:{n}": F.when(condition, F.col(f"RAW_{n}")) for k, condition in enumerate(sets) for n in names}
    q = exact_quantiles(raw_totals.select(*[c.alias(n) for n, c in masked.items()]), list(masked), p, **kw)
    return [{n: q[f"{k}:{n}"] for n in names} for k in range(len(sets))]


def bureau_partials_and_caps(bureau: DataFrame, **kw) -> tuple[DataFrame, dict[str, float | None]]:
    """Bureau partials (persisted: the caps and the features both read them) and the caps."""
    parts = PT.partials("bureau", bureau).persist()
    caps = overdue_caps(PT.bureau_raw_totals(parts), known_rows=parts.count(), **kw)
    return parts, caps


def bureau_profile(bureau: DataFrame, **kw) -> DataFrame:
    """Counts, arrears and exposure per applicant from bureau credits; the two
    days-overdue columns are capped at their 0.99 quantile over all bureau applicants."""
    parts, caps = bureau_partials_and_caps(bureau, **kw)
    return PT.finish("bureau", parts, caps)


def previous_profile(previous: DataFrame) -> DataFrame:
    """Outcomes, amounts and recency of earlier applications per applicant."""
    return PT.finish("previous", PT.partials("previous", previous))


def installment_profile(installments: DataFrame) -> DataFrame:
    """Lateness and underpayment of instalments per applicant."""
    return PT.finish("installments", PT.partials("installments", installments))


def pos_cash_profile(pos_cash: DataFrame) -> DataFrame:
    """Days past due and status counts of point-of-sale and cash loan months per applicant
    (the status counts count monthly rows, not loans)."""
    return PT.finish("pos_cash", PT.partials("pos_cash", pos_cash))


def card_profile(card: DataFrame) -> DataFrame:
    """Balances, limits, utilization and arrears of credit-line months per applicant."""
    return PT.finish("card", PT.partials("card", card))


def attach_histories(applicants: DataFrame, profiles: list[DataFrame]) -> DataFrame:
    """Left-join the per-applicant profiles onto the applicant keys.

    Each profile is unique per key and already hash-partitioned by it after
    its aggregation, so sort-merge joins reuse that partitioning and only the
    applicant side is shuffled once; adaptive execution turns a join into a
    broadcast when a profile's measured size is below the broadcast threshold.
    Profile rows of unknown applicants fall away; missing profiles give 0 in
    every added column, and the applicant's own columns are left as they are.
    """
    out = applicants
    added: list[str] = []
    for prof in profiles:
        cols = [c for c in prof.columns if c != KEY]
        out = out.join(prof, on=KEY, how="left")
        added += cols
    return out.select(*[c for c in applicants.columns],
                      *[F.coalesce(F.col(c), F.lit(0)).cast(dict(out.dtypes)[c]).alias(c) for c in added])
