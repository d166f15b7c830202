"""Running sums, category codes and folds in global order equal those of one sorted list."""

import numpy as np
import pytest

from loanlens.operators import cleaning as C
from loanlens.operators.running import running_sums
from loanlens.operators.split import stratified_folds


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_sums_span_partitions(spark, many_partitions):
    draw = np.random.default_rng(8)
    rows = [(int(draw.integers(0, 3) ** 2), int(x), int(draw.integers(0, 9)) if x % 11 else None) for x in draw.permutation(900)]
    out = running_sums(spark.createDataFrame(rows, "g int, x int, n long"), ["x"], ["n"], within=["g"], ahead=["n"]).collect()
    assert len(out) == 900
    for g in (0, 1, 4):
        mine = sorted((r.x, r.n, r.before_n, r.next_n) for r in out if r.g == g)
        total = 0
        for i, (_, n, before, after) in enumerate(mine):
            assert before == total and after == (mine[i + 1][1] if i + 1 < len(mine) else None)
            total += n or 0
    assert running_sums(spark.createDataFrame([], "x int, n long"), ["x"], ["n"]).count() == 0


def test_codes_of_very_many_texts(spark, many_partitions):
    df = spark.range(100_000).selectExpr("concat('t', id) AS a", "if(id % 3 = 0, null, 'é') AS b")
    codes = {(r.c, r.v): r.code for r in C.category_codes(df, ["a", "b"], missing_as="nan").collect()}
    texts = sorted(f"t{i}" for i in range(100_000))
    assert len(codes) == 100_002 and all(codes[0, t] == i for i, t in enumerate(texts))
    assert (codes[1, "nan"], codes[1, "é"]) == (0, 1)
    found = df.limit(2000).select("a", C.label_code(df["a"], texts).alias("code")).collect()
    assert all(texts[r.code] == r.a for r in found)


def test_folds_are_even_and_fixed(spark, many_partitions):
    df = spark.range(2003).selectExpr("id * 7 AS SK_ID_CURR", "cast(id % 13 = 0 AS bigint) AS TARGET")
    folds = stratified_folds(df).toPandas()
    sizes = folds.groupby(["TARGET", "fold"]).size().unstack()
    assert len(folds) == 2003 and sizes.shape == (2, 5) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    again = stratified_folds(df.repartition(3)).toPandas()
    assert folds.sort_values("SK_ID_CURR").values.tolist() == again.sort_values("SK_ID_CURR").values.tolist()
