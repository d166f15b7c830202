"""An exactly-once micro-batch sink for ``foreachBatch``.

Each attempt of a micro-batch writes into its own new folder; a small commit
marker per batch id, created only if absent, names the folder that counts.
If a query stops mid-batch and Spark replays the batch after a restart, the
replay writes a fresh folder; it counts only if no earlier attempt was
committed. A replay is always read to its end, as the state of a stateful query
is saved only then. Folders without a marker are never read, and nothing is
overwritten or deleted.

Where batches update earlier rows, ``compact`` merges what they wrote from time to
time, so reading takes one merged folder and a few batches, however long a stream runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.storage import list_names, read_marker, write_marker


def commit_batch(df: DataFrame, batch_id: int, output_dir: str, name: str = "rows") -> None:
    """Write one micro-batch's rows under ``output_dir`` and commit them once."""
    spark = df.sparkSession
    marker = f"{output_dir}/_commits/{name}-{batch_id:012d}"
    target = f"{output_dir}/{name}/batch-{batch_id:012d}-{uuid.uuid4().hex[:10]}"
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(target)
    write_marker(spark, marker, {"path": target, "batch_id": batch_id})


def _latest(spark: SparkSession, folder: str, name: str) -> dict | None:
    """The newest marker of a name in a folder, whose markers end in the batch id."""
    markers = [m for m in list_names(spark, folder) if m.startswith(f"{name}-")]
    return read_marker(spark, f"{folder}/{markers[-1]}") if markers else None


def committed(spark: SparkSession, output_dir: str, name: str = "rows", schema: str | None = None) -> DataFrame | None:
    """All committed rows of the sink (with ``batch_id``), or None before the first commit. Rows of
    batches that were merged are those of the merged folder."""
    merged = _latest(spark, f"{output_dir}/_merged", name)
    done = merged["batch_id"] if merged else -1
    markers = [m for m in list_names(spark, f"{output_dir}/_commits")
               if m.startswith(f"{name}-") and int(m.rsplit("-", 1)[1]) > done]
    paths = [read_marker(spark, f"{output_dir}/_commits/{m}")["path"] for m in markers]
    if merged:
        paths.append(merged["path"])
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


def compact(spark: SparkSession, output_dir: str, name: str, merge: Callable[[DataFrame], DataFrame], batch_id: int,
            every: int = 20) -> None:
    """After every so many batches, store ``merge`` of all committed rows in their place. It keeps the
    columns, ``batch_id`` among them, and gives the same when applied again with later rows."""
    merged = _latest(spark, f"{output_dir}/_merged", name)
    if batch_id - (merged["batch_id"] if merged else -1) < every:
        return
    target = f"{output_dir}/{name}/merged-{batch_id:012d}-{uuid.uuid4().hex[:10]}"
    merge(committed(spark, output_dir, name)).write.parquet(target)
    write_marker(spark, f"{output_dir}/_merged/{name}-{batch_id:012d}", {"path": target, "batch_id": batch_id})
