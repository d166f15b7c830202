"""Laws of the model jobs, checked with a small ensemble so they run quickly."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanlens.plans import scoring as S
from loanlens.plans import training as T
from loanlens.storage import task_slots
from loanlens.streaming.requests import scored_requests, start_request_stream

SMALL = T.TreeSettings(n_trees=6, max_depth=4)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_trees_and_probabilities(spark, tables):
    trees = T.train_boosted_trees(spark, tables, SMALL).collect()
    assert len(trees) == 6 and all(t.depth <= 4 and t.leaves <= 16 for t in trees)
    probs = T.predict_probability(spark, tables, SMALL)
    again = T.predict_probability(spark, tables, SMALL)
    a = sorted(tuple(r) for r in probs.collect())
    assert a == sorted(tuple(r) for r in again.collect())
    assert all(0.0 <= r[2] <= 1.0 for r in a)
    split = T.training_data(spark, tables)
    train_keys = {r[0] for r in split.train.select("SK_ID_CURR").collect()}
    assert not train_keys & {r[0] for r in a}


def test_attributions_add_up_to_log_odds(spark, tables):
    attrs = T.tree_attributions(spark, tables, SMALL)
    sums = attrs.groupBy("SK_ID_CURR").agg(F.sum("attribution").alias("s"), F.first("base_value").alias("b"))
    probs = T.predict_probability(spark, tables, SMALL)
    for r in sums.join(probs, "SK_ID_CURR").collect():
        assert abs(r.b + r.s - math.log(r.probability / (1 - r.probability))) < 1e-6


def test_model_roundtrip_scores_identically(spark, tables):
    rows = T.model_roundtrip(spark, tables, SMALL).collect()
    assert rows and all(r.probability_saved == r.probability_loaded for r in rows)


def test_stream_scores_equal_batch_scores(spark, tables):
    T.train_select_retrain(spark, tables, SMALL)
    model = S.load_scoring_model(spark, tables, SMALL)
    batch = S.score_requests(S.valid_requests(spark, tables), model)
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "source")
    raw = spark.read.parquet(os.path.join(tables, "score_requests.parquet"))
    raw.repartitionByRange(3, "received_at").write.parquet(src)
    start_request_stream(spark, src, os.path.join(work, "out"), os.path.join(work, "ckpt"), model).awaitTermination()
    streamed = scored_requests(spark, os.path.join(work, "out"))

    def norm(rows):
        return sorted((r.request_id, r.received_at, r.probability, r.risk_label, r.message,
                       tuple((x.feature, x.attribution) for x in r.reasons)) for r in rows)

    b, s = norm(batch.collect()), norm(streamed.collect())
    assert b == s
    assert all(len(r[5]) == 10 for r in b)


def test_requests_of_one_file_are_scored_by_all_cores(spark, tables):
    model = S.load_scoring_model(spark, tables, SMALL)
    scored = S.score_requests(S.valid_requests(spark, tables).coalesce(1), model)
    assert scored.select(F.spark_partition_id()).distinct().count() >= task_slots(spark)
