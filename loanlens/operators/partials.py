"""Mergeable per-applicant partial aggregates of the five history tables.

Every history feature is a count, a sum, a maximum or a mean (sum over
count), so a table's rows reduce to one row of partials per applicant, and the
partials of two row sets combine by adding counts and sums and taking the
larger maximum. ``finish`` turns partials into the features of the roll-ups,
with the same zero and ratio rules. Incremental refreshes keep partials, not
history rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import amt_payment_diff, credit_app_ratio, days_payment_diff, utilization_ratio
from loanlens.operators.history_names import KEY, SOURCE_FEATURES



def _mean_parts(prefix: str, col: str) -> list[tuple[str, str, Column]]:
    return [(f"s_{prefix}", "sum", F.sum(col)), (f"c_{prefix}", "sum", F.count(col))]


def _when(cond: Column, col: str) -> Column:
    return F.when(cond, F.col(col))


def part_specs() -> dict[str, list[tuple[str, str, Column]]]:
    """Per source: the prepared rows' partials as (name, how they merge, aggregate)."""
    return {
        "bureau": [
            ("n_credits", "sum", F.count("SK_ID_BUREAU")),
            ("n_active", "sum", F.count(_when(F.col("CREDIT_ACTIVE") == "Active", "SK_ID_BUREAU"))),
            ("n_closed", "sum", F.count(_when(F.col("CREDIT_ACTIVE") == "Closed", "SK_ID_BUREAU"))),
            ("t_days", "sum", F.sum("CREDIT_DAY_OVERDUE")),
            ("m_days", "max", F.max("CREDIT_DAY_OVERDUE")),
            ("s_overdue", "sum", F.sum("AMT_CREDIT_SUM_OVERDUE")),
            ("s_credit", "sum", F.sum("AMT_CREDIT_SUM")),
            ("s_debt", "sum", F.sum("AMT_CREDIT_SUM_DEBT")),
        ],
        "previous": [
            ("n_prev", "sum", F.count("SK_ID_PREV")),
            ("n_approved", "sum", F.count(_when(F.col("NAME_CONTRACT_STATUS") == "Approved", "SK_ID_PREV"))),
            ("n_refused", "sum", F.count(_when(F.col("NAME_CONTRACT_STATUS") == "Refused", "SK_ID_PREV"))),
            ("n_canceled", "sum", F.count(_when(F.col("NAME_CONTRACT_STATUS") == "Canceled", "SK_ID_PREV"))),
            ("n_unused", "sum", F.count(_when(F.col("NAME_CONTRACT_STATUS") == "Unused offer", "SK_ID_PREV"))),
            *_mean_parts("app", "AMT_APPLICATION"), ("x_app", "max", F.max("AMT_APPLICATION")),
            *_mean_parts("cred", "AMT_CREDIT"), ("x_cred", "max", F.max("AMT_CREDIT")),
            *_mean_parts("ratio", "CREDIT_APP_RATIO"),
            ("x_days", "max", F.max("DAYS_DECISION")),
            *_mean_parts("cnt", "CNT_PAYMENT"),
        ],
        "installments": [
            *_mean_parts("dd", "DAYS_PAYMENT_DIFF"), ("x_dd", "max", F.max("DAYS_PAYMENT_DIFF")),
            ("n_late", "sum", F.count_if(F.col("DAYS_PAYMENT_DIFF") > 0)),
            *_mean_parts("ad", "AMT_PAYMENT_DIFF"), ("x_ad", "max", F.max("AMT_PAYMENT_DIFF")),
            ("n_inst", "sum", F.count("NUM_INSTALMENT_NUMBER")),
            *_mean_parts("due", "AMT_INSTALMENT"), *_mean_parts("paid", "AMT_PAYMENT"),
        ],
        "pos_cash": [
            *_mean_parts("dpd", "SK_DPD"), ("x_dpd", "max", F.max("SK_DPD")),
            *_mean_parts("def", "SK_DPD_DEF"), ("x_def", "max", F.max("SK_DPD_DEF")),
            ("n_over", "sum", F.count_if(F.col("SK_DPD") > 0)),
            ("n_rec", "sum", F.count("SK_ID_PREV")),
            ("n_comp", "sum", F.count(_when(F.col("NAME_CONTRACT_STATUS") == "Completed", "SK_ID_PREV"))),
            ("n_act", "sum", F.count(_when(F.col("NAME_CONTRACT_STATUS") == "Active", "SK_ID_PREV"))),
            *_mean_parts("fut", "CNT_INSTALMENT_FUTURE"),
        ],
        "card": [
            *_mean_parts("bal", "AMT_BALANCE"), ("x_bal", "max", F.max("AMT_BALANCE")),
            *_mean_parts("lim", "AMT_CREDIT_LIMIT_ACTUAL"), *_mean_parts("util", "UTILIZATION_RATIO"),
            *_mean_parts("dpd", "SK_DPD"), ("x_dpd", "max", F.max("SK_DPD")),
            *_mean_parts("def", "SK_DPD_DEF"), ("x_def", "max", F.max("SK_DPD_DEF")),
            ("n_over", "sum", F.count_if(F.col("SK_DPD") > 0)),
            *_mean_parts("pay", "AMT_PAYMENT_TOTAL_CURRENT"), *_mean_parts("draw", "AMT_DRAWINGS_CURRENT"),
            ("n_rec", "sum", F.count("SK_ID_PREV")),
        ],
    }


SOURCES = ["bureau", "previous", "installments", "pos_cash", "card"]


def prepare(source: str, rows: DataFrame) -> DataFrame:
    """Keyed rows with the row-level columns a source's partials need."""
    rows = rows.where(F.col(KEY).isNotNull())
    if source == "previous":
        return rows.withColumn("CREDIT_APP_RATIO", credit_app_ratio())
    if source == "installments":
        return rows.withColumn("DAYS_PAYMENT_DIFF", days_payment_diff()).withColumn("AMT_PAYMENT_DIFF",
                                                                                    amt_payment_diff())
    if source == "card":
        return rows.withColumn("UTILIZATION_RATIO", utilization_ratio())
    return rows


def partials(source: str, rows: DataFrame) -> DataFrame:
    """One row of partials per applicant key of the rows."""
    return prepare(source, rows).groupBy(KEY).agg(*[agg.alias(name) for name, _, agg in part_specs()[source]])


def merge(source: str, parts: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Combine several partial rows per key (e.g. stored and new) into one."""
    aggs = [(F.sum(name) if how == "sum" else F.max(name)).alias(name) for name, how, _ in part_specs()[source]]
    return parts.groupBy(KEY, *extra_keys).agg(*aggs)


def _z(expr: Column, dtype: str) -> Column:
    return F.coalesce(expr, F.lit(0)).cast(dtype)


def _mean(prefix: str) -> Column:
    return F.coalesce(F.when(F.col(f"c_{prefix}") > 0, F.col(f"s_{prefix}") / F.col(f"c_{prefix}")), F.lit(0.0))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def bureau_raw_totals(parts: DataFrame) -> DataFrame:
    """RAW_TOTAL_DAYS_OVERDUE and RAW_MAX_DAYS_OVERDUE per bureau applicant, for the caps."""
    return parts.select(KEY, _z(F.col("t_days"), "double").alias("RAW_TOTAL_DAYS_OVERDUE"),
                        _z(F.col("m_days"), "double").alias("RAW_MAX_DAYS_OVERDUE"))


def finish(source: str, parts: DataFrame, caps: dict[str, float | None] | None = None) -> DataFrame:
    """The source's roll-up features from merged partials."""
    c = F.col
    if source == "bureau":
        credit = _z(c("s_credit"), "double")
        debt = F.greatest(_z(c("s_debt"), "double"), F.lit(0.0))
        t, m = _z(c("t_days"), "double"), _z(c("m_days"), "double")
        caps = caps or {}
        cap_t, cap_m = caps.get("TOTAL_DAYS_OVERDUE"), caps.get("MAX_DAYS_OVERDUE")
        cols = [_z(c("n_credits"), "bigint"), _z(c("n_active"), "bigint"), _z(c("n_closed"), "bigint"),
                t if cap_t is None else F.when(t > F.lit(cap_t), F.lit(cap_t)).otherwise(t),
                m if cap_m is None else F.when(m > F.lit(cap_m), F.lit(cap_m)).otherwise(m),
                _z(c("s_overdue"), "double"), credit, debt,
                F.greatest(_ratio(debt, credit), F.lit(0.0))]
    elif source == "previous":
        cols = [_z(c("n_prev"), "bigint"), _z(c("n_approved"), "bigint"), _z(c("n_refused"), "bigint"),
                _z(c("n_canceled"), "bigint"), _z(c("n_unused"), "bigint"), _mean("app"),
                _z(c("x_app"), "double"), _mean("cred"), _z(c("x_cred"), "double"), _mean("ratio"),
                _z(c("x_days"), "bigint"), _mean("cnt")]
    elif source == "installments":
        late, total = _z(c("n_late"), "bigint"), _z(c("n_inst"), "bigint")
        cols = [_mean("dd"), _z(c("x_dd"), "double"), late, _mean("ad"), _z(c("x_ad"), "double"), total,
                _mean("due"), _mean("paid"), _ratio(late, total)]
    elif source == "pos_cash":
        over, rec = _z(c("n_over"), "bigint"), _z(c("n_rec"), "bigint")
        cols = [_mean("dpd"), _z(c("x_dpd"), "bigint"), _mean("def"), _z(c("x_def"), "bigint"), over, rec,
                _z(c("n_comp"), "bigint"), _z(c("n_act"), "bigint"), _mean("fut"), _ratio(over, rec)]
    else:
        over, rec = _z(c("n_over"), "bigint"), _z(c("n_rec"), "bigint")
        cols = [_mean("bal"), _z(c("x_bal"), "double"), _mean("lim"), _mean("util"), _mean("dpd"),
                _z(c("x_dpd"), "bigint"), _mean("def"), _z(c("x_def"), "bigint"), over, _mean("pay"),
                _mean("draw"), rec, _ratio(over, rec)]
    names = SOURCE_FEATURES[source]
    return parts.select(KEY, *[col.alias(n) for col, n in zip(cols, names)])
