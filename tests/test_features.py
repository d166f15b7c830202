"""Laws of the feature table and its manifest."""

import os

from pyspark.sql import functions as F

from loanlens.operators.profiles import HISTORY_FEATURES
from loanlens.plans import features


def test_manifest_order_and_uniqueness(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    rows = features.manifest_roundtrip(spark, tables_dir).orderBy("position").collect()
    names = [r.feature for r in rows]
    assert [r.position for r in rows] == list(range(len(rows)))
    assert len(set(names)) == len(names)
    assert names[-len(HISTORY_FEATURES):] == HISTORY_FEATURES
    ratios = ["CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO", "CREDIT_TERM", "DAYS_EMPLOYED_RATIO", "AGE_INCOME_RATIO"]
    assert names[-len(HISTORY_FEATURES) - 5:-len(HISTORY_FEATURES)] == ratios
    i = names.index("age")
    assert names[i:i + 3] == ["age", "DAYS_EMPLOYED_ANOMALY", "EMPLOYED_YEARS"]
    assert "SK_ID_CURR" not in names and "TARGET" not in names


def test_assembled_vectors_are_complete(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    n = len(features.stored_features(spark, tables_dir).names)
    df = features.assemble_features(spark, tables_dir)
    bad = df.where((F.size("features") != n) | F.exists("features", lambda x: x.isNull() | F.isnan(x)))
    assert bad.count() == 0
    assert df.count() == df.select("SK_ID_CURR").distinct().count()
