"""An hourly view of scoring traffic, kept current while requests arrive.

Retries repeat a request's id, however late, so the stream remembers every id it has seen:
there is no watermark and nothing is dropped as late. The first row of an id counts as a
request, and all further ones as retries. Each micro-batch adds its counts to the hours it
touches, so the result does not depend on how rows are split into batches.

The state grows by one id for each request. On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider before the first start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators import requests as R
from loanlens.sources.missing import normalize_missing
from loanlens.sources.schemas import SCORE_REQUESTS
from loanlens.streaming.sink import commit_batch, committed, compact

HOUR_MICROS = 3_600_000_000
COUNTS = ["requests", "retries", "invalid", "high_risk"]


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "channel").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("batch_id").alias("batch_id"))


def start_request_monitor(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, probability: Column,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start counting the request files in ``source_dir``; ``probability`` is that of default, from a request's columns."""
    requests = normalize_missing(spark.readStream.schema(SCORE_REQUESTS).option("maxFilesPerTrigger", files_per_batch)
                                 .parquet(source_dir))
    hour = F.timestamp_micros(F.floor(F.unix_micros("submitted_at") / HOUR_MICROS) * HOUR_MICROS)
    rows = R.validated(requests).select(
        "request_id", hour.alias("hour"), "channel", (~F.col("valid")).cast("long").alias("invalid"),
        F.coalesce(F.col("valid") & (probability >= R.RISK_THRESHOLD), F.lit(False)).cast("long").alias("high_risk"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    # Every row counts as a retry; the first of its id takes that back and counts as a request.
    every = rows.select("hour", "channel", none.alias("requests"), one.alias("retries"), none.alias("invalid"),
                        none.alias("high_risk"))
    first = rows.dropDuplicates(["request_id"]).select("hour", "channel", one.alias("requests"), (-one).alias("retries"),
                                                       "invalid", "high_risk")

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(_added(batch.withColumn("batch_id", F.lit(batch_id))).drop("batch_id"), batch_id, output_dir, "traffic")
        compact(batch.sparkSession, output_dir, "traffic", _added, batch_id)

    writer = every.unionByName(first).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def request_traffic(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """The current table: (hour, channel, requests, retries, invalid, high_risk)."""
    counts = committed(spark, output_dir, "traffic")
    return None if counts is None else _added(counts).drop("batch_id")
