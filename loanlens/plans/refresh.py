"""Keep the stored history features current as history rows arrive.

State lives under one folder:

* ``partials/<source>/v<attempt>/bucket=<b>``: per-applicant partials of each
  history source, bucketed by a hash of SK_ID_CURR;
* ``features/v<attempt>/bucket=<b>``: the attached history features per applicant;
* ``_versions/<n>``: a marker per committed version naming, for every
  bucket, the version folder that holds it, the bureau caps, the batch ids
  merged so far and the bucket count, fixed when the state is created.

Merging a batch reduces its rows to partials (one shuffle of the batch),
rewrites only the buckets the batch touches into a new version folder, and
commits the new version with a marker that is created only if absent. A batch
already listed is skipped, so re-running a merge changes nothing, and a merge
stopped before its marker leaves the previous version in force. When the
bureau days-overdue caps move, every bucket's features are rebuilt, from the
partials rather than from history rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import partials as PT
from loanlens.operators import profiles as P
from loanlens.storage import list_names, path_exists, read_marker, write_marker

KEY = P.KEY
# Applicants per bucket aimed at when a state is created, and the bucket-count bounds.
APPLICANTS_PER_BUCKET = 250_000
MIN_BUCKETS = 4
MAX_BUCKETS = 4096


def bucket_count(n_applicants: int) -> int:
    """Buckets for a new state: enough that a bucket stays small, fixed for the state's life."""
    return max(MIN_BUCKETS, min(MAX_BUCKETS, -(-n_applicants // APPLICANTS_PER_BUCKET)))


def bucket_of(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(KEY)), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, state_dir: str) -> list[int]:
    return sorted(int(n) for n in list_names(spark, f"{state_dir}/_versions") if n.isdigit())


def current_version(spark: SparkSession, state_dir: str) -> dict | None:
    versions = _versions(spark, state_dir)
    return read_marker(spark, f"{state_dir}/_versions/{versions[-1]:08d}") if versions else None


def _paths(state_dir: str, kind: str, manifest: dict, buckets=None) -> list[str]:
    return [f"{state_dir}/{kind}/v{ver}/bucket={b}" for b, ver in manifest.items()
            if buckets is None or int(b) in buckets]


def _read(spark: SparkSession, paths: list[str], schema: str | None = None) -> DataFrame | None:
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


def _written_buckets(spark: SparkSession, folder: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in list_names(spark, folder) if n.startswith("bucket=")]


def _features_for(spark: SparkSession, state_dir: str, applicant_keys: DataFrame, parts: dict,
                  caps: dict, buckets: set[int] | None, n_buckets: int) -> DataFrame:
    keys = applicant_keys.select(KEY).withColumn("bucket", bucket_of(n_buckets))
    if buckets is not None:
        keys = keys.where(F.col("bucket").isin(sorted(buckets)))
    profiles = []
    for source in PT.SOURCES:
        stored = _read(spark, _paths(state_dir, f"partials/{source}", parts[source], buckets))
        if stored is None:
            names = [name for name, _, _ in PT.part_specs()[source]]
            stored = spark.range(0).select(F.lit(None).cast("bigint").alias(KEY),
                                           *[F.lit(None).cast("double").alias(n) for n in names])
        profiles.append(PT.finish(source, stored, caps if source == "bureau" else None))
    return P.attach_histories(keys, profiles)


def _caps(spark: SparkSession, state_dir: str, bureau_manifest: dict) -> dict:
    stored = _read(spark, _paths(state_dir, "partials/bureau", bureau_manifest))
    if stored is None:
        return {"TOTAL_DAYS_OVERDUE": None, "MAX_DAYS_OVERDUE": None}
    return P.overdue_caps(PT.bureau_raw_totals(stored))


def _commit(spark: SparkSession, state_dir: str, version: int, payload: dict) -> bool:
    return write_marker(spark, f"{state_dir}/_versions/{version:08d}", payload)


def merge_batch(spark: SparkSession, state_dir: str, batch_id: str, applicant_keys: DataFrame,
                rows: dict[str, DataFrame]) -> dict:
    """Merge one batch of new history rows (by source name) into the stored state.

    Returns the committed version; merging a batch id already merged returns
    the current version unchanged.
    """
    current = current_version(spark, state_dir) or {
        "version": -1, "merged": [], "parts": {s: {} for s in PT.SOURCES}, "features": {},
        "caps": {"TOTAL_DAYS_OVERDUE": None, "MAX_DAYS_OVERDUE": None},
        "buckets": bucket_count(applicant_keys.count())}
    if batch_id in current["merged"]:
        return current
    n_buckets = current["buckets"]
    version = current["version"] + 1
    # Each attempt writes folders of its own; only those named in a committed version count.
    attempt = f"{version}-{uuid.uuid4().hex[:10]}"
    parts = {s: dict(current["parts"][s]) for s in PT.SOURCES}
    touched: set[int] = set()
    for source, batch in rows.items():
        new = PT.partials(source, batch).withColumn("bucket", bucket_of(n_buckets)).persist()
        hit = {r["bucket"] for r in new.select("bucket").distinct().collect()}
        if not hit:
            continue
        old = _read(spark, _paths(state_dir, f"partials/{source}", parts[source], hit))
        combined = new if old is None else new.unionByName(old.withColumn("bucket", bucket_of(n_buckets)))
        folder = f"{state_dir}/partials/{source}/v{attempt}"
        PT.merge(source, combined, ("bucket",)).write.partitionBy("bucket").parquet(folder)
        for b in _written_buckets(spark, folder):
            parts[source][str(b)] = attempt
        touched |= hit
        new.unpersist()
    caps = _caps(spark, state_dir, parts["bureau"])
    stored_keys = _read(spark, _paths(state_dir, "features", current["features"]))
    if stored_keys is not None:
        fresh = applicant_keys.join(stored_keys.select(KEY), KEY, "left_anti")
        touched |= {r["bucket"] for r in fresh.select(bucket_of(n_buckets).alias("bucket")).distinct().collect()}
    rebuild_all = stored_keys is None or caps != current["caps"]
    features = dict(current["features"])
    folder = f"{state_dir}/features/v{attempt}"
    table = _features_for(spark, state_dir, applicant_keys, parts, caps, None if rebuild_all else touched, n_buckets)
    table.withColumn("bucket", bucket_of(n_buckets)).write.partitionBy("bucket").parquet(folder)
    if rebuild_all:
        features = {}
    for b in (range(n_buckets) if rebuild_all else touched):
        features.pop(str(b), None)
    for b in _written_buckets(spark, folder):
        features[str(b)] = attempt
    payload = {"version": version, "merged": current["merged"] + [batch_id], "parts": parts,
               "features": features, "caps": caps, "buckets": n_buckets}
    if not _commit(spark, state_dir, version, payload):
        # Another merge took this version; this batch is merged into what that one left.
        return merge_batch(spark, state_dir, batch_id, applicant_keys, rows)
    return payload


def stored_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored history features of the current version, one row per applicant."""
    current = current_version(spark, state_dir)
    if current is None or not current["features"]:
        raise RuntimeError(f"no committed history features under {state_dir}")
    df = _read(spark, _paths(state_dir, "features", current["features"]))
    return df.select(KEY, *P.HISTORY_FEATURES)


def is_merged(spark: SparkSession, state_dir: str, batch_id: str) -> bool:
    current = current_version(spark, state_dir)
    return current is not None and batch_id in current["merged"]


def has_state(spark: SparkSession, state_dir: str) -> bool:
    return path_exists(spark, f"{state_dir}/_versions")
