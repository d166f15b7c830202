"""Features and scores of applicants that training never saw."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import cleaning as C
from loanlens.operators.stages import ApplicantFeatures
from loanlens.plans import new_applicants as N
from loanlens.plans import training as T
from loanlens.plans.applicants import accepted_applicants
from loanlens.sources.ingest import scorable_applicants
from loanlens.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark, tables_dir):
    new = F.col("SK_ID_CURR") % 5 == 0
    return (accepted_applicants(spark, tables_dir).where(~new).persist(),
            scorable_applicants(read_table(spark, tables_dir, "applicants")).where(new).persist())


def test_features_of_new_applicants(spark, tables_dir, split):
    known, new = split
    # Invented texts that no known applicant has.
    odd = new.withColumns({"OCCUPATION_TYPE": F.lit("lighthouse keeper"), "NAME_HOUSING_TYPE": F.lit("lighthouse"),
                           "AMT_CREDIT": F.lit(None).cast("double")})
    out = N.prepare_new_applicants(spark, tables_dir, known, odd).toPandas()
    assert not out.duplicated(["SK_ID_CURR", "feature"]).any() and out["SK_ID_CURR"].nunique() == new.count()
    value = lambda name: set(out.loc[out["feature"] == name, "value"])
    assert value("OCCUPATION_TYPE") == {known.select("OCCUPATION_TYPE").dropna().distinct().count()}
    assert all(value(n) == {0.0} for n in set(out["feature"]) if n.startswith("NAME_HOUSING_TYPE_"))
    assert value("AMT_CREDIT") == {known.toPandas()["AMT_CREDIT"].median()}
    alone = N.prepare_new_applicants(spark, tables_dir, known, odd.limit(1)).toPandas()
    both = alone.merge(out, on=["SK_ID_CURR", "feature"])
    others = ~both["feature"].isin(["TOTAL_DAYS_OVERDUE", "MAX_DAYS_OVERDUE"])  # their caps leave new applicants out
    assert len(both) == len(alone) and np.allclose(both["value_x"][others], both["value_y"][others], equal_nan=True)


def test_statistics_of_several_sets_equal_single_fits(split):
    known = split[0].withColumn("part", F.col("SK_ID_CURR") % 3)
    columns = [c for c in split[0].columns if c not in ("SK_ID_CURR", "TARGET")]
    together = C.fit_cleanings(known, [F.col("part") != k for k in range(3)], columns=columns, known_rows=known.count())
    for k, stats in enumerate(together):
        assert stats.to_json() == C.fit_cleaning(known.where(F.col("part") != k).drop("part")).to_json()


def test_encoding_lists_are_parameters(spark):
    df = spark.createDataFrame([(1, 0, "b", "x", 1.0), (2, 1, "a", "y", 3.0), (3, 0, "a", None, None)],
                               "SK_ID_CURR long, TARGET long, ROOF string, WALL string, extra double")
    names = C.fit_cleaning(df, encoding=C.Encoding(["ROOF", "absent"], ["WALL"])).feature_names()
    assert names == ["ROOF", "extra", "age", "DAYS_EMPLOYED_ANOMALY", "EMPLOYED_YEARS", "WALL_y"]
    assert ApplicantFeatures(encoding=C.Encoding([], [])).fit(df).names()[0] == "extra"


def test_best_settings_reach_training(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(T, "TRIALS", 2)
    monkeypatch.setitem(T.SEARCH_SPACE, "n_trees", (2, 4))
    trials = T.tune_parameters(spark, tables_dir).collect()
    assert len(trials) == 2 and [r.auc for r in trials if r.best] == [max(r.auc for r in trials)]
    settings = T.tuned_settings(spark, tables_dir)
    assert T.train_boosted_trees(spark, tables_dir, settings).count() == settings.n_trees
