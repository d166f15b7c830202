"""Scoring requests continuously as files of requests arrive.

The stream applies the same per-row plan as the batch job (validate, align,
score, label, explain); with no state, window or watermark, a request is
scored whenever it arrives, however late its client time. Scored rows and
quarantined rows go to exactly-once sinks, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators import requests as R
from loanlens.plans.scoring import SCORED_COLUMNS, ScoringModel, score_requests
from loanlens.sources.missing import normalize_missing
from loanlens.sources.schemas import SCORE_REQUESTS
from loanlens.streaming.sink import commit_batch, committed


def start_request_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                         scoring: ScoringModel, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start scoring the request files in ``source_dir`` with a loaded model."""
    requests = (spark.readStream.schema(SCORE_REQUESTS).option("maxFilesPerTrigger", files_per_batch)
                .parquet(source_dir))
    checked = R.validated(normalize_missing(requests))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        commit_batch(batch.where("NOT valid"), batch_id, output_dir, "quarantine")
        commit_batch(score_requests(batch.where("valid"), scoring), batch_id, output_dir, "scored")
        batch.unpersist()

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_requests(spark: SparkSession, output_dir: str) -> DataFrame | None:
    rows = committed(spark, output_dir, "scored")
    return None if rows is None else rows.select(*SCORED_COLUMNS)
