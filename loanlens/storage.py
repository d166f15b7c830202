"""Where jobs keep what they write.

Everything a job stores (typed tables, quarantines, models, manifests,
streaming checkpoints) goes under one shared root: the checkpoint directory
the cluster names in ``spark.checkpoint.dir`` (or, when none is named, a
folder in the warehouse directory). That folder is visible to every executor
and outlives an executor loss, unlike a machine-local temp folder.

Jobs never overwrite or delete what they find: each run writes into a fresh
folder of its own, and small marker files record which results are complete.
"""

from __future__ import annotations

import json
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Raised whenever the meaning of stored feature tables or models changes, so
# results stored by earlier code are not reused.
STORE_FORMAT = 6
TASKS_PER_SLOT = 3


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` of the session,
    else the session's checkpoint directory, else a folder in the warehouse
    directory (where Spark keeps managed tables, shared storage on a cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        return qualified(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/loanlens-store")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return qualified(spark, root)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of its file system. Without one it means the cluster's default file
    system to Spark, but the local disk to tasks that open files themselves."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString().rstrip("/")


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder path under the storage root for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return "/".join([storage_root(spark), *parts, f"run-{stamp}-{uuid.uuid4().hex[:10]}"])


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_run_dir`` named for the caller, in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def task_slots(spark: SparkSession) -> int:
    """How many tasks the cluster runs at once, which is the most a barrier stage may have."""
    context = spark.sparkContext._jsc.sc()
    return context.maxNumConcurrentTasks(context.resourceProfileManager().defaultResourceProfile())


def spread(df: DataFrame) -> DataFrame:
    """The same rows dealt evenly to a few tasks for each core, for steps that take long for each row.

    Such rows are often few bytes, so that Spark would read them from one file in one task."""
    return df.repartition(TASKS_PER_SLOT * task_slots(df.sparkSession))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, payload: dict) -> bool:
    """Create a small JSON marker file; returns False if it already exists.

    It is written under another name and then renamed, so nobody ever reads half a marker, and of
    several writers one succeeds."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        return False
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    never_replace = spark.sparkContext._gateway.new_array(rename, 1)
    never_replace[0] = rename.valueOf("NONE")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(jpath).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(jpath), never_replace)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    return True


def read_marker(spark: SparkSession, path: str) -> dict | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files behind the given paths (names, sizes, times),
    so stored results can be matched to the inputs they came from."""
    import hashlib

    h = hashlib.sha1(f"store-format-{STORE_FORMAT}".encode())
    for p in sorted(paths):
        fs, jpath = _fs(spark, p)
        if not fs.exists(jpath):
            h.update(f"{p}:absent".encode())
            continue
        it = fs.listFiles(jpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """Write a frame to a fresh folder of the store and read it back.

    This cuts the plan at a point several later steps start from. The files lie
    in shared storage, so the loss of an executor costs no more than the tasks
    it was running. They stay until the store's owner clears them.
    """
    path = new_run_dir(df.sparkSession, *parts)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
