"""Path-dependent tree Shapley attributions for boosted-tree models, over whole tables.

Attributions follow Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018), with each node's weighted training
count as its cover and no background data.

For a tree, the conditional expectation given a feature set S is a sum over
leaves of ``value * prod_u (m_u if u in S else c_u)``, where for each feature
u on the leaf's path m_u says whether the row satisfies every split on u along
the path and c_u is the product of the cover ratios of those splits. Shapley
values are linear in the game, so each leaf contributes on its own, and its
contribution to the features of its path depends only on the row's match
pattern over those features. With depth at most D a leaf has at most D path
features, so all 2^D patterns are tabulated once per leaf on the driver.

Leaves of a branch, the lowest BRANCH_DEPTH splits of a tree, share most of their
path. So a branch has one table, the sum of its leaves', by the outcomes of its
tests: whether the row lies in the interval of each feature on the way to the
branch, and at or below the threshold of each split within it. A ``mapInArrow``
task then evaluates whole Arrow batches in NumPy: a row's outcomes per branch are
a few comparisons, and its attributions are table lookups summed per feature. The
tables are sized by the model, never by the data, and are broadcast once.

Values are in log-odds, as the leaf values are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession


# Rows explained at a time; what they need stays in the processor's cache.
CHUNK = 32
# Levels of splits in a branch, whose leaves share a table.
BRANCH_DEPTH = 2


@dataclass
class LeafTables:
    """Per branch: the features it tests, their intervals (lo, hi] and the attribution
    of every outcome; plus the model's expected log-odds."""

    feat: np.ndarray  # [branches, tests] int
    lo: np.ndarray  # [branches, tests]
    hi: np.ndarray  # [branches, tests]
    phi: np.ndarray  # [branches, 2^tests, tests]
    base: float
    n_features: int


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])


def _leaf_pattern_table(values: np.ndarray, covers: np.ndarray, d: int) -> np.ndarray:
    """[L, 2^d, d] attributions of leaves with d path features for every pattern."""
    n = values.shape[0]
    out = np.zeros((n, 1 << d, d))
    w = _shapley_weights(d)
    for p in range(1 << d):
        m = [(p >> j) & 1 for j in range(d)]
        for k in range(d):
            poly = np.zeros((n, d))
            poly[:, 0] = 1.0
            for u in range(d):
                if u == k:
                    continue
                shifted = np.zeros_like(poly)
                shifted[:, 1:] = poly[:, :-1]
                poly = poly * covers[:, u][:, None] + shifted * m[u]
            out[:, p, k] = values * (m[k] - covers[:, k]) * (poly @ w)
    return out


def leaf_tables(nodes: list, n_features: int, depth: int) -> LeafTables:
    """Tabulate the ensemble from its nodes: rows (tree, id, value, cover, left, right, feature, threshold)."""
    by_tree: dict[int, dict[int, tuple]] = {}
    for r in nodes:
        by_tree.setdefault(r[0], {})[r[1]] = r
    branches = []  # tests (feature, lo, hi) of each branch
    leaves = []  # (value, branch, {feature: (lo, hi, cover ratio, tests that hold, tests that fail)})
    base = 0.0
    for tree in by_tree.values():
        children = {c for r in tree.values() for c in (r[4], r[5]) if c >= 0}
        root = next(i for i in tree if i not in children)
        root_cover = tree[root][3]
        stack = [(root, {}, 0, None)]
        while stack:
            node_id, path, level, branch = stack.pop()
            r = tree[node_id]
            if branch is None and (r[4] < 0 or level >= depth - BRANCH_DEPTH):
                branch = len(branches)
                branches.append([(f, lo, hi) for f, (lo, hi, *_) in path.items()])
                path = {f: (*p[:3], 1 << j, 0) for j, (f, p) in enumerate(path.items())}
            if r[4] < 0:
                value = r[2]
                base += value * (r[3] / root_cover if root_cover > 0 else 0.0)
                leaves.append((value, branch, path))
                continue
            feature, thr, cover = r[6], r[7], r[3]
            test = 0
            if branch is not None:
                test = 1 << len(branches[branch])
                branches[branch].append((feature, -np.inf, thr))
            for child, left in ((r[4], True), (r[5], False)):
                ratio = tree[child][3] / cover if cover > 0 else 0.0
                lo, hi, c, hold, fail = path.get(feature, (-np.inf, np.inf, 1.0, 0, 0))
                lo, hi = (lo, min(hi, thr)) if left else (max(lo, thr), hi)
                hold, fail = (hold | test, fail) if left else (hold, fail | test)
                stack.append((child, path | {feature: (lo, hi, c * ratio, hold, fail)}, level + 1, branch))
    width = max((len(tests) for tests in branches), default=0)
    feat = np.zeros((len(branches), width), dtype=np.int64)
    lo = np.full((len(branches), width), -np.inf)
    hi = np.full((len(branches), width), np.inf)
    for i, tests in enumerate(branches):
        for j, test in enumerate(tests):
            feat[i, j], lo[i, j], hi[i, j] = test
    phi = np.zeros((len(branches), width, 1 << width))
    by_size: dict[int, list[tuple]] = {}
    for leaf in leaves:
        by_size.setdefault(len(leaf[2]), []).append(leaf)
    outcomes = np.arange(1 << width)
    for d, some in by_size.items():
        if d == 0:
            continue
        paths = np.array([[(f, *p[2:]) for f, p in path.items()] for _, _, path in some])
        branch, used = np.array([b for _, b, _ in some]), paths[:, :, 0].astype(np.int64)
        hold, fail = (paths[:, :, k, None].astype(np.int64) for k in (2, 3))
        # The leaf's match pattern for every outcome of its branch's tests.
        matches = ((outcomes & hold) == hold) & ((outcomes & fail) == 0)
        pattern = (matches << np.arange(d)[:, None]).sum(axis=1)
        table = _leaf_pattern_table(np.array([v for v, *_ in some]), paths[:, :, 1], d)
        for k in range(d):
            # A feature's attributions stand with the first of its tests.
            place = (feat[branch] == used[:, k, None]).argmax(axis=1)
            np.add.at(phi, (branch, place), np.take_along_axis(table[:, :, k], pattern, axis=1))
    return LeafTables(feat, lo, hi, np.ascontiguousarray(phi.transpose(0, 2, 1)), base, n_features)


def attribute(x: np.ndarray, t: LeafTables, chunk: int = CHUNK) -> np.ndarray:
    """[rows, features] attributions of a batch of feature rows.

    Rows are the last axis of a chunk, so each step runs over neighbours in memory: test the
    rows against every branch's intervals, pack the bits into the branch's outcome number, look up
    what the outcome gives each feature, and sum that over the branches, sorted by feature.
    """
    out = np.zeros((x.shape[0], t.n_features))
    depth = t.feat.shape[1]
    leaf, place = np.nonzero((t.phi != 0).any(axis=1))
    if not len(leaf):
        return out
    order = np.argsort(t.feat[leaf, place], kind="stable")
    leaf, place = leaf[order], place[order]
    features, starts = np.unique(t.feat[leaf, place], return_index=True)
    table = t.phi[leaf, :, place].ravel()
    first = (np.arange(len(leaf)) << depth)[:, None]
    kind = np.min_scalar_type((1 << depth) - 1)
    for s in range(0, x.shape[0], chunk):
        columns = np.ascontiguousarray(x[s:s + chunk].T)
        pattern = np.zeros((len(t.feat), columns.shape[1]), kind)
        for j in range(depth):
            values = columns.take(t.feat[:, j], axis=0)
            inside = (values > t.lo[:, j, None]) & (values <= t.hi[:, j, None])
            pattern |= inside.astype(kind) << kind.type(j)
        given = table.take(first + pattern.take(leaf, axis=0))
        out[s:s + chunk, features] = np.add.reduceat(given, starts, axis=0).T
    return out


def share(spark: SparkSession, tables: LeafTables) -> Broadcast:
    """Broadcast leaf tables once, for reuse by every job that explains rows with them."""
    return spark.sparkContext.broadcast(tables)


def attribution_arrays(df: DataFrame, tables: LeafTables | Broadcast, key: str | list[str] = "SK_ID_CURR",
                       features: str = "features") -> DataFrame:
    """The ``key`` columns and ``attributions`` (array<double>) for every row
    of ``df``, computed batch-wise in Arrow with the broadcast leaf tables;
    the key columns pass through unchanged, so no join is needed afterwards."""
    keep = [key] if isinstance(key, str) else list(key)
    shared = tables if isinstance(tables, Broadcast) else share(df.sparkSession, tables)
    n_feat = shared.value.n_features

    def run(batches):
        import pyarrow as pa

        t = shared.value
        for batch in batches:
            lists = batch.column(len(keep))
            rows = batch.num_rows
            x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, n_feat)
            phi = attribute(x, t)
            offsets = pa.array(np.arange(0, (rows + 1) * n_feat, n_feat, dtype=np.int32))
            arr = pa.ListArray.from_arrays(offsets, pa.array(phi.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(keep))] + [arr],
                                             names=keep + ["attributions"])

    fields = {f.name: f for f in df.schema.fields}
    schema = ", ".join(f"`{k}` {fields[k].dataType.simpleString()}" for k in keep) + ", attributions array<double>"
    return df.select(*keep, features).mapInArrow(run, schema)
