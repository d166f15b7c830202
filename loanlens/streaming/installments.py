"""Instalment lateness features kept current while payment files arrive.

A file-source stream of instalment rows feeds Structured Streaming's
stateful aggregation of mergeable partials per applicant (sums, counts and
maxima, kept in the checkpointed state store). Each micro-batch emits the
updated partials of the applicants it touched (update mode) into an
exactly-once change log, which is merged from time to time; the profile is the
latest partial per applicant, finished into the nine features. The table carries no event time, so no
watermark applies and no row is ever dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators import partials as PT
from loanlens.sources.missing import normalize_missing
from loanlens.sources.schemas import INSTALLMENT_PAYMENTS
from loanlens.streaming.sink import commit_batch, committed, compact

KEY = "SK_ID_CURR"


def start_installment_profile_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of instalment rows in ``source_dir``."""
    rows = (spark.readStream.schema(INSTALLMENT_PAYMENTS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))
    partials = PT.partials("installments", normalize_missing(rows))

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, batch_id, output_dir, "partials")
        compact(batch.sparkSession, output_dir, "partials", latest_partials, batch_id)

    writer = partials.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_partials(log: DataFrame) -> DataFrame:
    """Each applicant's row of the last batch that has one."""
    names = [c for c in log.columns if c not in (KEY, "batch_id")]
    return log.groupBy(KEY).agg(F.max_by(F.struct(*names), "batch_id").alias("p"), F.max("batch_id").alias("batch_id")).select(
        KEY, "p.*", "batch_id")


def installment_profile_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current profile: each applicant's latest committed partials, finished."""
    log = committed(spark, output_dir, "partials")
    if log is None:
        names = [name for name, _, _ in PT.part_specs()["installments"]]
        empty = spark.range(0).select(F.lit(None).cast("bigint").alias(KEY),
                                      *[F.lit(None).cast("double").alias(n) for n in names])
        return PT.finish("installments", empty)
    return PT.finish("installments", latest_partials(log))
