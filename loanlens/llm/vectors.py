"""Near-duplicate vectors by an exact metric range join.

1. Vectors are scaled to length one, so that a cosine of c is a distance of
   sqrt(2 - 2c). Pivots far from each other are drawn from a bounded sample.
2. A vector belongs to the cell of its nearest pivot. Two vectors within the
   distance can lie in different cells only if one is near the other's cell; by the
   triangle inequality, that shows in the distances to the two pivots and in the
   other cell's radius. Such vectors are copied to that cell as guests.
3. Cells are compared on their own. Large ones are split into blocks, each written once to a
   file in shared storage, and each pair of blocks is compared on its own from their files. It
   gives a count and one link for each vector, not all pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.shared_files import open_folder
from loanlens.storage import new_run_dir, remove_run_dir, stored, task_slots

# Bounds of the sample that pivots are drawn from, and of their number.
SAMPLE, MAX_PIVOTS = 4096, 256
BLOCK = 2048
# Room for rounding in the distances that decide about guests; links are decided by cosine.
ROUNDING = 1e-9


def _may_link(distance: np.ndarray, home: np.ndarray, radius: np.ndarray, reach: float) -> np.ndarray:
    """Which cells before its own a vector is a guest of, by its distances to all pivots."""
    own = distance[np.arange(len(home)), home]
    near = (distance <= radius + reach + ROUNDING) & (distance - own[:, None] <= 2 * reach + ROUNDING)
    return near & (np.arange(distance.shape[1]) < home[:, None])


def _draw_pivots(sample: np.ndarray, reach: float) -> np.ndarray:
    """Vectors of the sample, each the farthest from those before. Their number is the
    smallest power of two that needs about the fewest comparisons on the sample: many for
    clustered vectors, few where all are equally far apart and most would be guests."""
    chosen, nearest = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(MAX_PIVOTS, len(sample)) and nearest.max() > reach:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    distance = np.sqrt(np.maximum(0, 2 - 2 * sample @ sample[chosen].T))
    costs = {}
    for n in {1 << k for k in range(len(chosen).bit_length())} | {len(chosen)}:
        home, far = distance[:, :n].argmin(axis=1), distance[:, :n].min(axis=1)
        radius = np.array([far[home == k].max(initial=-9.0) for k in range(n)])
        members = np.bincount(home, minlength=n)
        guests = _may_link(distance[:, :n], home, radius, reach).sum(axis=0)
        costs[n] = (members * (members / 2 + guests)).sum()
    return sample[chosen[:min(n for n, cost in costs.items() if cost <= 1.1 * min(costs.values()))]]


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *,
                    min_cosine: float = 0.9) -> DataFrame:
    """Groups of vectors linked by a cosine of `min_cosine` or more, in double precision.

    Returns a row for each input row: the id (under its own name), n_links (other
    rows it is linked with), component_id (smallest id reachable by links, its own
    included) and kept (whether it is that row).

    Vectors that are null, empty or zero, or hold a null, NaN or infinite component,
    are linked with nothing, as are rows with a null id and vectors of different
    lengths. Of rows that repeat an id, one is compared (the greatest vector) and all
    get its result. Other columns are ignored. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    usable = rows.where("id is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('inf'))"
                        " and exists(v, x -> x <> 0)").groupBy("id").agg(F.max("v").alias("v"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Scaled by the largest component first, as squares could leave the range of doubles.
            units = [u / np.linalg.norm(u) for v in batch.column(1) if len(u := np.array(v.as_py()) / np.abs(v.as_py()).max())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(u) for u in units], pa.int64()), pa.array([u.tobytes() for u in units], pa.binary())],
                names=["id", "n", "v"])

    units = stored(usable.mapInArrow(scale, "id long, n long, v binary"), "vectors")
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + ROUNDING
    sample = units.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    pivots = {n: _draw_pivots(np.stack([np.frombuffer(r["v"]) for r in sample if r["n"] == n]), reach)
              for n in {r["n"] for r in sample}}

    def distances(raw: list[bytes], centres: np.ndarray) -> np.ndarray:
        x = np.frombuffer(b"".join(raw)).reshape(len(raw), -1)
        return np.sqrt(np.maximum(0, 2 - 2 * x @ centres.T))

    def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[bytes]]]:
        lengths, raw = batch.column("n").to_numpy(), batch.column("v").to_pylist()
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            yield int(n), at, [raw[i] for i in at]

    # A vector length that the sample lacks has one cell, around the first axis.
    centres = lambda n: pivots.get(n, np.eye(1, n))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for n, at, raw in by_length(batch):
                d = distances(raw, centres(n))
                cell[at], far[at] = d.argmin(axis=1), d.min(axis=1)
            yield batch.append_column("cell", pa.array(cell)).append_column("far", pa.array(far))

    settled = units.mapInArrow(settle, "id long, n long, v binary, cell long, far double")
    radius = {(r["n"], r["cell"]): r["far"] for r in settled.groupBy("n", "cell").agg(F.max("far").alias("far")).collect()}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector as a member of its cell and as a guest of earlier cells it may have links in."""
        for batch in batches:
            for n, at, raw in by_length(batch):
                d, home = distances(raw, centres(n)), batch.column("cell").to_numpy()[at]
                wide = np.array([radius.get((n, k), -9.0) for k in range(d.shape[1])])
                near = _may_link(d, home, wide, reach)
                near[np.arange(len(at)), home] = True
                i, cell = np.nonzero(near)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(i), n)), pa.array(cell), batch.column("id").take(pa.array(at[i])),
                    batch.column("v").take(pa.array(at[i])), pa.array(cell != home[i])], names=["n", "cell", "id", "v", "guest"])

    spread_out = settled.mapInArrow(spread, "n long, cell long, id long, v binary, guest boolean")
    blocks = stored(spread_out.groupBy("n", "cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / BLOCK).alias("member_blocks"),
        F.ceil(F.count_if("guest") / BLOCK).alias("guest_blocks")).where("member_blocks > 0"), "vectors")
    # Members' blocks come first. Each meets all blocks of its cell once, guests' blocks meet members' only:
    # two guests meet in a cell of their own.
    block = F.when(F.col("guest"), F.col("member_blocks") + F.pmod(F.xxhash64("id"), F.col("guest_blocks"))).otherwise(
        F.pmod(F.xxhash64("id"), F.col("member_blocks")))
    dealt = spread_out.join(F.broadcast(blocks), ["n", "cell"]).select(
        "n", "cell", block.alias("own"), (~F.col("guest")).alias("member"), "id", "v")
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector-blocks")

    def save(group: pa.Table) -> pa.Table:
        """Write a block's ids and then its vectors to a file of its own."""
        files, root = open_folder(folder)
        files.create_dir(root)
        name = uuid.uuid4().hex
        with files.open_output_stream(f"{root}/{name}") as out:
            out.write(group["id"].to_numpy().tobytes())
            out.write(b"".join(group["v"].to_pylist()))
        return group.select(["n", "cell", "own", "member"]).slice(0, 1).append_column("file", pa.array([name]))

    def load(n: int, name: str) -> tuple[np.ndarray, np.ndarray]:
        files, root = open_folder(folder)
        with files.open_input_stream(f"{root}/{name}") as found:
            numbers = found.read()
        rows = len(numbers) // (8 * (n + 1))
        return np.frombuffer(numbers, np.int64, rows), np.frombuffer(numbers, np.float64, offset=8 * rows).reshape(rows, n)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (p for batch in batches for p in batch.to_pylist()):
            (left, x), (right, y) = load(pair["n"], pair["a"]), load(pair["n"], pair["b"])
            alone = pair["a"] == pair["b"]
            linked = x @ y.T >= min_cosine
            if alone:
                np.fill_diagonal(linked, False)
            total = np.concatenate([linked.sum(axis=1), [] if alone else linked.sum(axis=0)]).astype(np.int64)
            both = left if alone else np.concatenate([left, right])
            least = _smallest_reachable(left, right, linked)[:len(both)]
            yield pa.RecordBatch.from_arrays([pa.array(c[total > 0]) for c in (both, total, least)], names=["id", "n", "least"])

    try:
        saved = stored(dealt.groupBy("n", "cell", "own").applyInArrow(
            save, "n long, cell long, own long, member boolean, file string"), "vectors")
        others = saved.select("n", "cell", F.col("own").alias("other"), F.col("file").alias("b"))
        pairs = saved.where("member").join(others, ["n", "cell"]).where("own <= other").select("n", F.col("file").alias("a"), "b")
        links = stored(pairs.repartition(4 * task_slots(spark), "a", "b").mapInArrow(
            compare, "id long, n long, least long"), "vectors")
    finally:
        remove_run_dir(spark, folder)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    result = counts.join(groups, counts["id"] == groups["node"]).select(F.col("id").alias("linked"), "n_links", "component")
    return rows.select("id").join(result, F.col("id") == F.col("linked"), "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))


def _smallest_reachable(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each vector of a pair of blocks, the smallest id it reaches by the pair's links."""
    ids, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    i, j = np.nonzero(linked)
    a, b = place[i], place[len(left) + j]
    label = np.arange(len(ids))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return ids[label[place]]
        label = new
