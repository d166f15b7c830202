"""Small hand-worked cases for the operators, built in the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from loanlens.operators import attribution as A
from loanlens.operators import cleaning as C
from loanlens.operators import profiles as P
from loanlens.operators import requests as R
from loanlens.operators.importance import weak_features
from loanlens.operators.quantiles import exact_medians, exact_quantiles, order_statistics, values_at_ranks
from loanlens.operators.split import stratified_split, holdout_quotas


def rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_bureau_rollup_hand_case(spark):
    df = spark.createDataFrame(
        [(1, 10, "Active", 0, 0.0, 1000.0, 400.0), (1, 11, "Closed", 10, 5.0, 1000.0, None),
         (2, 12, "Sold", 110, 0.0, 0.0, -50.0), (None, 13, "Active", 999, 0.0, 1.0, 1.0)],
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_DAY_OVERDUE bigint, "
        "AMT_CREDIT_SUM_OVERDUE double, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double")
    got = rows(P.bureau_profile(df), "SK_ID_CURR")
    # caps over applicants 1 and 2: T in (10, 110) -> 109, M in (10, 110) -> 109
    assert got == [(1, 2, 1, 1, 10.0, 10.0, 5.0, 2000.0, 400.0, 0.2), (2, 1, 0, 0, 109.0, 109.0, 0.0, 0.0, 0.0, 0.0)]


def test_previous_rollup_hand_case(spark):
    df = spark.createDataFrame(
        [(1, 20, "Approved", 100.0, 120.0, -300, 12.0), (1, 21, "Canceled", 0.0, None, -10, None),
         (1, 22, "Refused", None, 60.0, -50, 6.0)],
        "SK_ID_CURR bigint, SK_ID_PREV bigint, NAME_CONTRACT_STATUS string, AMT_APPLICATION double, "
        "AMT_CREDIT double, DAYS_DECISION bigint, CNT_PAYMENT double")
    assert rows(P.previous_profile(df), "SK_ID_CURR") == [(1, 3, 1, 1, 1, 0, 50.0, 100.0, 90.0, 120.0, 0.6, -10, 9.0)]


def test_installment_rollup_hand_case(spark):
    df = spark.createDataFrame(
        [(1, 1, -120.0, -114.0, 100.0, 70.0), (1, 2, -90.0, -93.0, 100.0, 100.0), (1, 3, -60.0, -60.0, 100.0, 100.0),
         (1, 4, -30.0, None, 100.0, None)],
        "SK_ID_CURR bigint, NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double")
    assert rows(P.installment_profile(df), "SK_ID_CURR") == [(1, 1.0, 6.0, 1, 10.0, 30.0, 4, 100.0, 90.0, 0.25)]


def test_pos_cash_rollup_hand_case(spark):
    df = spark.createDataFrame(
        [(1, 20, "Active", 0, 0, 2.0), (1, 20, "Active", 8, 4, 1.0), (1, 20, "Completed", 0, 0, 0.0),
         (1, 23, "Signed", 0, 0, None)],
        "SK_ID_CURR bigint, SK_ID_PREV bigint, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint, "
        "CNT_INSTALMENT_FUTURE double")
    assert rows(P.pos_cash_profile(df), "SK_ID_CURR") == [(1, 2.0, 8, 1.0, 4, 1, 4, 1, 2, 1.0, 0.25)]


def test_card_rollup_hand_case(spark):
    df = spark.createDataFrame(
        [(1, 30, 150.0, 100.0, 4, 2, 10.0, None), (1, 30, 50.0, 0.0, 0, 0, 30.0, None)],
        "SK_ID_CURR bigint, SK_ID_PREV bigint, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double, SK_DPD bigint, "
        "SK_DPD_DEF bigint, AMT_PAYMENT_TOTAL_CURRENT double, AMT_DRAWINGS_CURRENT double")
    assert rows(P.card_profile(df), "SK_ID_CURR") == [(1, 100.0, 150.0, 50.0, 0.75, 2.0, 4, 1.0, 2, 1, 20.0, 0.0, 2, 0.5)]


def test_attach_keeps_every_applicant_and_fills_zeros(spark):
    apps = spark.createDataFrame([(1, None), (2, 5.0)], "SK_ID_CURR bigint, OWN double")
    prof = spark.createDataFrame([(2, 3), (9, 4)], "SK_ID_CURR bigint, N bigint")
    got = rows(P.attach_histories(apps, [prof]), "SK_ID_CURR")
    assert got == [(1, None, 0), (2, 5.0, 3)]


def test_exact_median_and_cap(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_medians(df, ["x"])["x"] == 2.5
    assert math.isclose(exact_quantiles(df, ["x"], 0.99)["x"], 9.79)


def test_exact_quantile_bracket_path_matches_small_path(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).cast("double").alias("x"))
    small = order_statistics(df, ["x"], 0.37)["x"]
    bracketed = order_statistics(df, ["x"], 0.37, accuracy=500, small_limit=0)["x"]
    assert (small.lower, small.upper) == (bracketed.lower, bracketed.upper)
    assert values_at_ranks(df, "x", [0], small_limit=0)[0] == 0.0


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    modes, levels = C.modes_and_levels(df, ["c"], ["c"])[0]
    assert modes == {"c": "a"} and levels == {"c": ["a", "b"]}


def test_label_codes_follow_code_points(spark):
    df = spark.createDataFrame([("b",), ("a",), ("Z",)], "c string")
    _, levels = C.modes_and_levels(df, ["c"], ["c"])[0]
    got = [r[0] for r in df.select(C.label_code(F.col("c"), levels["c"])).collect()]
    assert got == [2, 1, 0]


def test_dummies_drop_first_level_and_zero_missing(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("Z",)], "c string")
    _, levels = C.modes_and_levels(df, ["c"], ["c"])[0]
    dummies = C.dummy_columns("c", levels["c"])
    assert [n for n, _ in dummies] == ["c_a", "c_b"]
    got = [tuple(r) for r in df.select(*[e for _, e in dummies]).collect()]
    assert got == [(0, 1), (1, 0), (0, 0), (0, 0)]


SCORES = [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.2), (0, 0.1)]


def test_split_quotas_and_determinism(spark):
    assert holdout_quotas({0: 92, 1: 8}) == {0: 18, 1: 2}
    df = spark.createDataFrame([(i * 1000003, 1 if i < 8 else 0) for i in range(100)], "SK_ID_CURR bigint, TARGET bigint")
    a = stratified_split(df)
    b = stratified_split(df.repartition(7))
    counts = {(r.TARGET, r.is_test): r["count"] for r in a.groupBy("TARGET", "is_test").count().collect()}
    assert counts[(0, True)] == 18 and counts[(1, True)] == 2
    assert sorted(a.collect()) == sorted(b.collect())


def test_weak_features_strictly_below_cutoff(spark):
    imp = spark.createDataFrame([("a", 0.0), ("b", 0.0009), ("c", 0.001)], "feature string, importance double")
    assert sorted(r.feature for r in weak_features(imp).collect()) == ["a", "b"]


def test_tree_shapley_worked_example():
    nodes = [(0, 0, 0.0, 100.0, 1, 2, 0, 0.5), (0, 1, 0.0, 50.0, -1, -1, -1, None),
             (0, 2, 2.0, 50.0, 3, 4, 1, 0.5), (0, 3, 0.0, 25.0, -1, -1, -1, None),
             (0, 4, 4.0, 25.0, -1, -1, -1, None)]
    t = A.leaf_tables(nodes, n_features=3, depth=5)
    assert t.base == 1.0
    phi = A.attribute(np.array([[1.0, 1.0, 7.0], [1.0, 0.0, 7.0]]), t)
    assert np.allclose(phi, [[1.5, 1.5, 0.0], [0.5, -1.5, 0.0]])


def test_request_ratios_and_label(spark):
    df = spark.createDataFrame([(150000.0, 500000.0, 25000.0, 35.0, 5.0), (0.0, 500000.0, 25000.0, 35.0, 5.0)],
                               "amt_income double, amt_credit double, amt_annuity double, age double, "
                               "employed_years double")
    got = [tuple(r) for r in df.select(*R.request_ratio_columns()).collect()]
    assert np.allclose(got[0], [10 / 3, 1 / 6, 20, 1 / 7, 35 / 150000])
    assert np.allclose(got[1], [0, 0, 20, 1 / 7, 0])
    p = spark.createDataFrame([(0.5,), (0.1005,)], "p double")
    msgs = [r[0] for r in p.select(R.risk_message(F.col("p"))).collect()]
    assert msgs[0] == "Default Probability: 50.00%\nRisk Level: HIGH RISK"
    assert msgs[1] == f"Default Probability: {0.1005:.2%}\nRisk Level: LOW RISK"


def test_request_validation_names_failing_inputs(spark):
    from loanlens.sources.schemas import SCORE_REQUESTS

    base = [1, None, None, "web", 1.0, 1.0, 1.0, 35.0, 5.0, 0.5, 0.5, 0.5, 0.0, 0.3, 0.0, 0.3]
    bad = list(base)
    bad[0], bad[7], bad[14] = 2, 80.0, 2.5  # made-up out-of-range age and a fractional count
    df = spark.createDataFrame([tuple(base), tuple(bad)], SCORE_REQUESTS)
    got = {r.request_id: (r.valid, r.reason) for r in R.validated(df).collect()}
    assert got == {1: (True, None), 2: (False, "age,refused_apps")}


def test_small_path_matches_general_path(spark):
    df = spark.range(0, 3001).select(((F.col("id") * 7919) % 3011).cast("double").alias("x"),
                                     F.when(F.col("id") % 3 == 0, F.col("id")).cast("double").alias("y"))
    for p in (0.0, 0.37, 0.5, 0.99, 1.0):
        general = order_statistics(df, ["x", "y"], p)
        small = order_statistics(df, ["x", "y"], p, known_rows=3001)
        for c in ("x", "y"):
            assert (general[c].n, general[c].lower, general[c].upper) == (small[c].n, small[c].lower, small[c].upper)


def test_hot_key_rollup_matches_brute_force(spark):
    import pandas as pd

    rng = np.random.default_rng(7)
    n = 3000
    keys = np.where(np.arange(n) < n // 3, 1, rng.integers(2, 200, n))  # one key holds a third of the rows
    due = rng.integers(-900, -10, n).astype(float)
    paid = np.where(rng.random(n) < 0.05, np.nan, due + rng.integers(-20, 30, n))
    amt = rng.integers(0, 5000, n).astype(float)
    pay = np.where(np.isnan(paid), np.nan, amt - rng.integers(-100, 300, n))
    pdf = pd.DataFrame({"SK_ID_CURR": keys, "NUM_INSTALMENT_NUMBER": np.arange(n), "DAYS_INSTALMENT": due,
                        "DAYS_ENTRY_PAYMENT": paid, "AMT_INSTALMENT": amt, "AMT_PAYMENT": pay})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None)).repartition(8)
    got = {r.SK_ID_CURR: r for r in P.installment_profile(df).collect()}
    pdf["dd"] = pdf.DAYS_ENTRY_PAYMENT - pdf.DAYS_INSTALMENT
    pdf["ad"] = pdf.AMT_INSTALMENT - pdf.AMT_PAYMENT
    for key, g in pdf.groupby("SK_ID_CURR"):
        r = got[key]
        late = int((g.dd > 0).sum())
        assert r.LATE_PAYMENTS == late and r.TOTAL_INSTALLMENTS == len(g)
        assert math.isclose(r.MEAN_DAYS_PAYMENT_DIFF, g.dd.mean() if g.dd.notna().any() else 0.0, rel_tol=1e-9)
        assert math.isclose(r.MAX_AMT_PAYMENT_DIFF, g.ad.max() if g.ad.notna().any() else 0.0, rel_tol=1e-9)
        assert math.isclose(r.LATE_PAYMENT_RATIO, late / len(g), rel_tol=1e-12)


def test_bracket_path_exact_on_a_large_column(spark):
    n = 300_000
    df = spark.range(0, n).select(
        # heavy ties at 0 plus a long tail, and a column with nulls
        F.when(F.col("id") % 3 == 0, F.lit(0.0)).otherwise(F.exp(F.sin(F.col("id")) * 4)).alias("a"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") * 2654435761) % 1000003).cast("double")
        .alias("b"))
    local = df.toPandas()
    for p in (0.5, 0.99):
        got = order_statistics(df, ["a", "b"], p)
        for c in ("a", "b"):
            values = np.sort(local[c].dropna().to_numpy())
            k = math.floor(p * (len(values) - 1))
            assert got[c].n == len(values)
            assert (got[c].lower, got[c].upper) == (values[k], values[min(k + 1, len(values) - 1)])


def test_split_quotas_on_a_large_table(spark):
    n = 250_000
    df = spark.range(0, n).select((F.col("id") * 7 + 3).alias("SK_ID_CURR"),
                                  (F.col("id") % 13 == 0).cast("bigint").alias("TARGET"))
    counts = {r.TARGET: r["count"] for r in df.groupBy("TARGET").count().collect()}
    quotas = holdout_quotas(counts)
    split = stratified_split(df).persist()
    got = {r.TARGET: r["count"] for r in split.where("is_test").groupBy("TARGET").count().collect()}
    assert got == quotas and sum(got.values()) == math.ceil(0.2 * n)
    again = stratified_split(df.repartition(5)).where("is_test").select("SK_ID_CURR")
    assert again.exceptAll(split.where("is_test").select("SK_ID_CURR")).count() == 0
