"""Cleaning and encoding of the applicant table.

The fitted statistics (dropped columns, medians, modes, caps, the sentinel
median and category levels) are computed with a handful of global
aggregations, kept in :class:`CleaningStats` (saved as JSON beside a model),
and applied with one ``select`` of plain column expressions, so a transform
is a single narrow stage with no shuffle.

Order of the steps, each on the previous result: drop sparse columns; fill
numeric columns with their exact median and text columns with their most
frequent value; cap income, credit and annuity at their 0.99 quantile; add
age; flag and repair the employment sentinel and add tenure in years;
label-encode seven columns; expand eight columns into 0/1 dummies.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import years_from_days
from loanlens.operators.quantiles import order_statistics
from loanlens.operators.running import running_sums
from loanlens.sources.missing import is_missing

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Cleaning settings of the lending model.
MISSING_THRESHOLD = 0.60
CAP_PERCENTILE = 0.99
CAPPED_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY"]
EMPLOYMENT_SENTINEL = 365243
LABEL_ENCODED = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "EMERGENCYSTATE_MODE",
                 "OCCUPATION_TYPE", "ORGANIZATION_TYPE"]
ONE_HOT = ["NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
           "WEEKDAY_APPR_PROCESS_START", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE"]
# Text that stands for a missing category when categories are ranked.
MISSING_LEVEL = "nan"
# Up to this many levels, a column's codes are part of the plan; more are looked up in Arrow batches.
INLINE_LEVELS = 500


def numeric_columns(df: DataFrame, exclude: Sequence[str] = (KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_profile(raw: DataFrame) -> DataFrame:
    """(column, null_fraction) for every column; null, NaN and missing tokens count as missing.

    One global aggregation computes every fraction; ``stack`` turns the
    single wide row into one row per column.
    """
    fields = raw.schema.fields
    aggs = [F.avg(is_missing(F.col(f.name), f.dataType).cast("double")).alias(f"f{i}")
            for i, f in enumerate(fields)]
    wide = raw.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', coalesce(f{i}, 0D)" for i, f in enumerate(fields))
    return wide.selectExpr(f"stack({len(fields)}, {pairs}) AS (column, null_fraction)")


def sparse_columns(profile_rows: list, threshold: float = MISSING_THRESHOLD) -> list[str]:
    """Columns whose missing fraction is strictly above the threshold."""
    return [r["column"] for r in profile_rows if r["null_fraction"] > threshold]


def exact_median_values(df: DataFrame, cols: Sequence[str], known_rows: int | None = None) -> dict[str, float | None]:
    return {c: s.midpoint() for c, s in order_statistics(df, cols, 0.5, known_rows=known_rows).items()}


def value_counts(df: DataFrame, cols: Sequence[str], sets: Sequence[Column]) -> DataFrame:
    """(c, v, cnt): for each present text value of each column, its count in every set of
    rows, in one shuffle with map-side combining."""
    items = [F.when(F.col(c).isNotNull(), F.struct(F.lit(i).alias("c"), F.col(c).alias("v")))
             for i, c in enumerate(cols)]
    present = F.filter(F.array(*items), lambda x: x.isNotNull())
    counts = F.array(*[F.count_if(F.col("sets")[k]) for k in range(len(sets))])
    return (df.select(F.array(*sets).alias("sets"), F.explode(present).alias("e")).select("e.c", "e.v", "sets")
            .groupBy("c", "v").agg(counts.alias("cnt")))


def modes_and_levels(df: DataFrame, cols: Sequence[str], level_cols: Sequence[str],
                     sets: Sequence[Column] | None = None) -> list[tuple[dict, dict]]:
    """For each set of rows (all of them by default): the most frequent present value of each text column (a tie
    goes to the smallest value in code-point order) and the sorted distinct present
    values of the ``level_cols``. One histogram serves all."""
    cols, sets = list(cols), sets or [F.lit(True)]
    if not cols:
        return [({}, {}) for _ in sets]
    counts = value_counts(df, cols, sets).persist()
    count = lambda k: F.col("cnt")[k]
    best = counts.groupBy("c").agg(F.array(*[
        F.min(F.when(count(k) > 0, F.struct((-count(k)).alias("neg"), F.col("v").alias("v")))) for k in range(len(sets))
    ]).alias("m")).collect()
    wanted = {i: c for i, c in enumerate(cols) if c in set(level_cols)}
    found = [({cols[r["c"]]: r["m"][k]["v"] for r in best if r["m"][k]}, {c: [] for c in wanted.values()})
             for k in range(len(sets))]
    if wanted:
        for r in counts.where(F.col("c").isin(list(wanted))).collect():
            for k, n in enumerate(r["cnt"]):
                if n:
                    found[k][1][wanted[r["c"]]].append(r["v"])
    counts.unpersist()
    return [(modes, {c: sorted(v) for c, v in levels.items()}) for modes, levels in found]


def category_codes(df: DataFrame, cols: Sequence[str], missing_as: str | None = None) -> DataFrame:
    """(c, v, code): every distinct text v of the c-th column with its 0-based rank in code-point
    order; with ``missing_as`` a missing value counts as that text. Any number of texts."""
    values = df.select(*[F.coalesce(F.col(c), F.lit(missing_as)).alias(c) for c in cols])
    texts = value_counts(values, cols, [F.lit(True)]).select("c", "v", F.lit(1).alias("one"))
    return running_sums(texts, ["v"], ["one"], within=["c"]).select("c", "v", F.col("before_one").cast("bigint").alias("code"))


def label_code(col: Column, levels: list[str]) -> Column:
    """0-based position of the text among the sorted levels, as BIGINT; NULL if it is none of them."""
    if not levels:
        return F.lit(None).cast("bigint")
    if len(levels) <= INLINE_LEVELS:
        return F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i).cast("bigint"))])[col]

    @F.arrow_udf("bigint")
    def position(texts: pa.Array) -> pa.Array:
        return pc.index_in(texts, value_set=pa.array(levels, texts.type)).cast(pa.int64())

    return position(col)


def dummy_columns(col: str, levels: list[str], value: Column | None = None) -> list[tuple[str, Column]]:
    """(name, 0/1 expression) for every level but the first; missing gives 0."""
    value = F.col(col) if value is None else value
    return [(f"{col}_{lv}", F.coalesce((value == F.lit(lv)).cast("int"), F.lit(0))) for lv in levels[1:]]


def capped(col: Column, cap: float | None) -> Column:
    if cap is None:
        return col
    return F.when(col > F.lit(cap), F.lit(cap)).otherwise(col)


@dataclass(frozen=True)
class Encoding:
    """Which text columns become ranks and which become 0/1 columns; absent ones are skipped."""

    label: Sequence[str] = tuple(LABEL_ENCODED)
    one_hot: Sequence[str] = tuple(ONE_HOT)


@dataclass
class CleaningStats:
    """Everything the cleaning steps learn from the applicant table."""

    input_columns: list[str]
    dropped: list[str]
    null_fractions: dict[str, float]
    medians: dict[str, float | None]
    modes: dict[str, str | None]
    caps: dict[str, float | None]
    employment_median: float | None
    label_levels: dict[str, list[str]]
    onehot_levels: dict[str, list[str]]
    numeric: list[str] = field(default_factory=list)
    strings: list[str] = field(default_factory=list)
    # Order of the one-hot columns, as JSON objects don't keep theirs.
    one_hot: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> CleaningStats:
        return CleaningStats(**json.loads(text))

    def kept(self) -> list[str]:
        return [c for c in self.input_columns if c not in self.dropped and c not in (KEY, LABEL)]

    # Column names of the cleaned table, in order, key and label excluded.
    def feature_names(self) -> list[str]:
        return [name for name, _ in cleaning_expressions(self)]


def fit_cleaning(df: DataFrame, threshold: float = MISSING_THRESHOLD, cap_percentile: float = CAP_PERCENTILE,
                 known_rows: int | None = None, encoding: Encoding = Encoding()) -> CleaningStats:
    """Learn the cleaning statistics from an applicant table whose missing markers are already NULL."""
    return fit_cleanings(df, [F.lit(True)], threshold, cap_percentile, known_rows, encoding)[0]


def fit_cleanings(df: DataFrame, sets: Sequence[Column], threshold: float = MISSING_THRESHOLD,
                  cap_percentile: float = CAP_PERCENTILE, known_rows: int | None = None,
                  encoding: Encoding = Encoding(), columns: Sequence[str] | None = None) -> list[CleaningStats]:
    """The statistics of several sets of rows, which may overlap, such as all folds but one,
    for the given columns or all but key and label.

    ``sets`` are conditions that are never NULL. Each pass over the table serves all sets: a
    column counts for a set where its condition holds and is NULL elsewhere."""
    columns = list(columns or [c for c in df.columns if c not in (KEY, LABEL)])
    numeric = [c for c in numeric_columns(df) if c in columns]
    encoded = [*encoding.label, *encoding.one_hot]
    within = lambda k, value, name: F.when(sets[k], value).alias(f"{k}:{name}")
    missing = df.agg(*[F.avg(within(k, F.col(c).isNull().cast("double"), c)).alias(f"{k}:{c}")
                       for k in range(len(sets)) for c in columns]).first().asDict()
    profiles = [{c: missing[f"{k}:{c}"] or 0.0 for c in columns} for k in range(len(sets))]
    dropped = [[c for c in columns if profile[c] > threshold] for profile in profiles]
    parts = [(k, c) for k in range(len(sets)) for c in numeric if c not in dropped[k]]
    middle = exact_median_values(df.select(*[within(k, F.col(c), c) for k, c in parts]), [f"{k}:{c}" for k, c in parts],
                                 known_rows)
    strings = [c for c in string_columns(df) if c in columns]
    texts = modes_and_levels(df, strings, [c for c in encoded if c in strings], sets)

    values, targets = [], {}
    for k in range(len(sets)):
        fill = lambda c: _filled(F.col(c).cast("double"), middle.get(f"{k}:{c}"))
        for c in CAPPED_COLUMNS:
            if (k, c) in parts:
                values.append(within(k, fill(c), c))
                targets[f"{k}:{c}"] = cap_percentile
        if (k, "DAYS_EMPLOYED") in parts:
            employed = fill("DAYS_EMPLOYED")
            values.append(within(k, F.when(employed != EMPLOYMENT_SENTINEL, employed), "DAYS_EMPLOYED"))
            targets[f"{k}:DAYS_EMPLOYED"] = 0.5
    ranks = order_statistics(df.select(*values), list(targets), targets, known_rows=known_rows)
    out = []
    for k in range(len(sets)):
        kept = lambda names: [c for c in names if c in columns and c not in dropped[k]]
        # Filling adds no new level (a mode is a present value), so the levels of the
        # filled columns are the present values.
        modes, levels = texts[k]
        out.append(CleaningStats(
            input_columns=columns, dropped=dropped[k], null_fractions=profiles[k],
            medians={c: middle[f"{k}:{c}"] for c in kept(numeric)}, modes={c: modes.get(c) for c in kept(strings)},
            caps={c: ranks[f"{k}:{c}"].linear() for c in CAPPED_COLUMNS if f"{k}:{c}" in ranks},
            employment_median=ranks[f"{k}:DAYS_EMPLOYED"].midpoint() if f"{k}:DAYS_EMPLOYED" in ranks else None,
            label_levels={c: levels[c] for c in kept(encoding.label) if c in levels},
            onehot_levels={c: levels[c] for c in kept(encoding.one_hot) if c in levels},
            numeric=kept(numeric), strings=kept(strings), one_hot=[c for c in kept(encoding.one_hot) if c in levels]))
    return out


def _filled(col: Column, value: float | str | None) -> Column:
    return col if value is None else F.coalesce(col, F.lit(value))


def cleaning_expressions(stats: CleaningStats) -> list[tuple[str, Column]]:
    """(feature name, DOUBLE expression over the applicant's columns) for every cleaned feature.

    Names are kept apart from the expressions: dummy names may differ only in case,
    which Spark column names cannot. Text columns that are not encoded are no features.
    """
    cols: dict[str, Column] = {}
    for c in stats.kept():
        source = F.col(f"`{c}`")
        if c in stats.numeric:
            cols[c] = _filled(source.cast("double"), stats.medians.get(c))
            if c in CAPPED_COLUMNS:
                cols[c] = capped(cols[c], stats.caps.get(c))
        elif c in stats.label_levels or c in stats.onehot_levels:
            cols[c] = _filled(source, stats.modes.get(c))
    nothing = F.lit(None).cast("double")
    employed = cols.get("DAYS_EMPLOYED", nothing)
    sentinel = employed == F.lit(float(EMPLOYMENT_SENTINEL))
    repaired = employed if stats.employment_median is None else F.when(
        sentinel, F.lit(stats.employment_median)).otherwise(employed)
    if "DAYS_EMPLOYED" in cols:
        cols["DAYS_EMPLOYED"] = repaired
    dummies = []
    for c in stats.one_hot:
        dummies += [(name, expr.cast("double")) for name, expr in dummy_columns(c, stats.onehot_levels[c], cols[c])]
    for c, levels in stats.label_levels.items():
        # A level unseen when fitting gets the next free code.
        cols[c] = F.coalesce(label_code(cols[c], levels), F.lit(len(levels)).cast("bigint"))
    return [*[(c, expr.cast("double")) for c, expr in cols.items() if c not in stats.one_hot],
            ("age", years_from_days(cols.get("DAYS_BIRTH", nothing))),
            ("DAYS_EMPLOYED_ANOMALY", F.coalesce(sentinel.cast("int"), F.lit(0)).cast("double")),
            ("EMPLOYED_YEARS", years_from_days(repaired)), *dummies]


def apply_cleaning(df: DataFrame, stats: CleaningStats) -> DataFrame:
    """Key, label and ``features``: the cleaned values as one DOUBLE array in
    ``stats.feature_names()`` order, computed in one projection."""
    return df.select(KEY, LABEL, F.array(*[e for _, e in cleaning_expressions(stats)]).alias("features"))
