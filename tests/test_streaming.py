"""The micro-batch sink commits each batch id once."""

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from loanlens.sources.schemas import SCORE_REQUESTS
from loanlens.storage import path_exists, qualified, read_marker, write_marker
from loanlens.streaming.monitor import request_traffic, start_request_monitor
from loanlens.streaming.sink import commit_batch, committed, compact


def test_replayed_batch_is_written_once(spark):
    out = tempfile.mkdtemp(prefix="sink-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    commit_batch(first, 0, out)
    # a replay of batch 0 after a stop, and the next batch
    commit_batch(first, 0, out)
    commit_batch(spark.createDataFrame([(3, "c")], "k bigint, v string"), 1, out)
    rows = sorted((r.k, r.v, r.batch_id) for r in committed(spark, out).collect())
    assert rows == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]
    assert committed(spark, tempfile.mkdtemp(prefix="sink-empty-")) is None


def test_merged_batches_stand_for_their_rows(spark, tmp_path):
    newest = lambda log: log.groupBy("k").agg(F.max_by("v", "batch_id").alias("v"), F.max("batch_id").alias("batch_id"))
    for batch in range(7):
        commit_batch(spark.createDataFrame([(batch % 2, batch)], "k bigint, v bigint"), batch, str(tmp_path))
        compact(spark, str(tmp_path), "rows", newest, batch, every=3)
        assert {r.k: r.v for r in newest(committed(spark, str(tmp_path))).collect()} == {b % 2: b for b in range(batch + 1)}
    assert committed(spark, str(tmp_path)).count() == 3


def test_one_of_several_writers_sets_a_marker(spark, tmp_path):
    path = f"{tmp_path}/markers/one"
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: write_marker(spark, path, {"writer": i}), range(8)))
    assert sum(won) == 1 and won[read_marker(spark, path)["writer"]]
    assert not write_marker(spark, path, {"writer": 9}) and not path_exists(spark, f"{path}-other")
    assert qualified(spark, "/shared/x") == "file:/shared/x"


def test_hourly_traffic_counts_late_retries_once(spark, tmp_path):
    # Invented requests: the first comes three times, the last time with the next file.
    good = [1.0, 1.0, 1.0, 30.0, 2.0, 0.5, 0.2, 0.5, 0.1, 0.1, 1.0, 0.1]
    at = lambda hour, minute: dt.datetime(2026, 3, 1, hour, minute)
    row = lambda i, sent, values: (i, at(20, 0), sent, "web", *values)
    files = [[row(1, at(9, 59), good), row(1, at(9, 59), good), row(2, at(10, 0), [*good[:3], 99.0, *good[4:]])],
             [row(1, at(9, 59), good), row(3, at(9, 0), [*good[:6], 0.9, *good[7:]]), row(2, at(10, 0), [*good[:3], 99.0, *good[4:]])]]
    for rows in files:
        spark.createDataFrame(rows, SCORE_REQUESTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        start_request_monitor(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state",
                              1 - F.col("ext_source_2")).awaitTermination()
    found = {r.hour.hour: tuple(r)[2:] for r in request_traffic(spark, f"{tmp_path}/out").collect()}
    assert found == {9: (2, 2, 0, 1), 10: (1, 1, 1, 0)}
