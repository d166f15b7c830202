"""Near-duplicate texts by HyperMinHash sketches, confirmed on full shingle sets.

1. Every text becomes the set of its distinct word shingles. Texts with equal
   sets form one class, found by a digest of the set, so a text copied a
   million times is compared once.
2. A sketch splits the hash range into buckets. For the smallest hash of each it
   keeps the number of leading zeros and the ten bits after the first one: two
   bytes a bucket. A bucket without a shingle takes over another's register, in
   an order fixed for each bucket, so short texts fill the whole sketch too.
3. Runs of registers are band keys. In every group of classes with a common key,
   two of them serve as centres; the others are paired with these only, so a
   group gives twice its size in pairs, not its square.
4. Pairs whose estimated similarity, corrected for registers that agree by
   chance, is clearly too low are put aside. The rest are decided on their full
   shingle sets.
5. Links join into components. A group that still holds several chooses new centres from
   different components, as long as this joins many of its components at a time. In
   groups of two or three, the first round tries all pairs.
6. In the larger groups that are left with several components, all texts are compared
   with those of other components, on their full shingle sets. The texts are dealt to
   blocks, and a task compares two blocks, so no group has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.words import hash_words, mix, shingles, text_slices
from loanlens.storage import stored

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
# An estimate from 160 registers has a standard error of 0.032 at a similarity of
# 0.8; pairs are put aside only when they are six of these below the threshold.
SLACK = 0.19
# A group chooses new centres if the last ones left this share of its components or less.
FRUITFUL = 0.8
# Shingles of the texts in one block, on average.
BLOCK_SHINGLES = 1 << 18

_ORDERS = np.argsort(mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set of sorted, distinct 64-bit hashes: a row of registers,
    all zero for an empty set."""
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return out
    values = np.concatenate(sets)
    bucket = ((values >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    cell = np.repeat(np.arange(len(sets)), sizes) * REGISTERS + bucket
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    least = np.minimum.reduceat(mix(values), first) | np.uint64(1)
    zeros = (64 - np.frexp(least.astype(np.float64))[1]).clip(0, 62)
    mantissa = (least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    out.ravel()[cell[first]] = ((zeros + 1) << MANTISSA_BITS).astype(np.uint16) | mantissa.astype(np.uint16)
    rows, columns = np.nonzero((out == 0) & (sizes > 0)[:, None])
    own, step = out.copy(), 0
    while len(rows):
        found = own[rows, _ORDERS[columns, step]]
        out[rows, columns] = found
        rows, columns, step = rows[found == 0], columns[found == 0], step + 1
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    rows = sketches.reshape(len(sketches), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(1 << 16) + rows[:, :, k])
    return keys.view(np.int64)


def chance_agreement(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The share of registers on which disjoint sets of these sizes agree."""
    zeros = np.arange(63)[:, None]
    # The smallest of n values has at least k leading zeros unless all are above 2^-k.
    reach = lambda n, k: 1 - (1 - 2.0 ** -k) ** np.maximum(n / REGISTERS, 1)
    level = lambda n: reach(n, zeros) - reach(n, zeros + 1)
    return (level(n_a) * level(n_b)).sum(axis=0) / 2 ** MANTISSA_BITS


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets from their sketches, without chance agreements."""
    chance = chance_agreement(n_a, n_b)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def shingle_profiles(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """For each row (id, n_shingles, digest of its shingle set, sketch, band keys);
    the last three are null for texts without a word."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1)):
                words, _, _, bounds = hash_words(texts)
                sets = [np.unique(shingles(words[i:j], size)) for i, j in zip(bounds, bounds[1:])]
                sketches = sketch_sets(sets)
                empty = np.array([not len(s) for s in sets])
                keys = pa.ListArray.from_arrays(
                    np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32), band_keys(sketches).ravel(),
                    mask=pa.array(empty))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(begin, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_digest(s) for s in sets], pa.binary()),
                    pa.array([x.tobytes() if not e else None for x, e in zip(sketches, empty)], pa.binary()),
                    keys,
                ], names=["id", "n_shingles", "digest", "sketch", "bands"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        profile, "id long, n_shingles long, digest binary, sketch binary, bands array<long>")


def _set_digest(shingle_set: np.ndarray) -> bytes | None:
    return blake2b(shingle_set.tobytes(), digest_size=16).digest() if len(shingle_set) else None


def _with_digest(texts: DataFrame, size: int) -> DataFrame:
    """Rows (id, text) with the digest of the text's shingle set."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for _, texts in text_slices(batch.column(1)):
                words, _, _, bounds = hash_words(texts)
                digests += [_set_digest(np.unique(shingles(words[i:j], size))) for i, j in zip(bounds, bounds[1:])]
            yield batch.append_column("digest", pa.array(digests, pa.binary()))

    return texts.mapInArrow(add, "id long, text string, digest binary")


def _plausible(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that their sketches don't rule out."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for k in ("sketch_a", "sketch_b"))
            sizes = (batch.column(k).to_numpy() for k in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(estimate_similarity(a, b, *sizes) >= least))

    side = lambda x: classes.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"),
                                    F.col("n_shingles").alias(f"n_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, known = None, None
        for batch in batches:
            keep = []
            for b, *texts in zip(*(batch.column(k).to_pylist() for k in ("b", "text_a", "text_b"))):
                fresh = texts if b != centre else texts[:1]
                words, _, _, bounds = hash_words([t.encode() for t in fresh])
                sets = [np.unique(shingles(words[i:j], size)) for i, j in zip(bounds, bounds[1:])]
                centre, known = b, sets[1] if len(sets) > 1 else known
                common = len(np.intersect1d(sets[0], known, assume_unique=True))
                keep.append(100 * common >= percent * (len(sets[0]) + len(known) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(confirm, "a long, b long")


def links_between(sets: list[np.ndarray], components: np.ndarray, first: np.ndarray, percent: int) -> list[tuple]:
    """Links (i, j) that join the components of all similar sets, i among the `first` and
    j among the others, or both anywhere if all are first."""
    sizes, parts = np.array([len(s) for s in sets]), components.copy()
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum([0, *sizes])
    others = np.arange(len(sets)) if first.all() else np.flatnonzero(~first)
    theirs = np.concatenate([column[starts[j]:starts[j + 1]] for j in others])
    begins = np.cumsum([0, *sizes[others][:-1]])
    held, found = np.zeros(len(values), np.int32), []
    for i in np.flatnonzero(first):
        near = (parts[others] != parts[i]) & (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(
            sizes[others], sizes[i]))
        if not near.any():
            continue
        own = column[starts[i]:starts[i + 1]]
        held[own] = 1
        common = np.add.reduceat(held[theirs], begins)
        held[own] = 0
        for j in others[near & (100 * common >= percent * (sizes[i] + sizes[others] - common))]:
            if parts[j] != parts[i]:
                found.append((i, j))
                parts[parts == parts[j]] = parts[i]
    return found


def _links_left(placed: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join the components which similar texts of one group still have."""
    several = placed.groupBy("key").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rows = stored(placed.join(several.select("key", "n"), "key").select("key", "n", "id", "component"), "near-duplicates")
    # A text's block is a part of the largest group it is in, so that texts with many common
    # groups meet in few pairs of blocks.
    homes = rows.groupBy("id", "component").agg(F.max(F.struct("n", "key"))["key"].alias("home")).join(
        classes.select("id", "n_shingles"), "id")
    parts = homes.groupBy("home").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    blocks = stored(homes.join(parts, "home").select(
        "id", "component", F.xxhash64("home", F.pmod(F.xxhash64("id"), "parts")).alias("block")), "near-duplicates")
    dealt = rows.select("key", "id").join(blocks.select("id", "block"), "id")
    met = dealt.groupBy("key").agg(F.collect_set("block").alias("met"))
    meetings = dealt.join(met, "key").groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("met"))).alias("met")).join(blocks, "id").select(
        "id", "component", "block", F.explode("met").alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        ids, components, block, low = (table.column(k).to_numpy() for k in ("id", "component", "block", "low"))
        sets = []
        for chunk in table.column("text").chunks:
            for _, some in text_slices(chunk):
                words, _, _, bounds = hash_words(some)
                sets += [np.unique(shingles(words[i:j], size)) for i, j in zip(bounds, bounds[1:])]
        found = np.array(links_between(sets, components, block == low, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return meetings.select("id", "component", "block", F.least("block", "other").alias("low"), F.greatest(
        "block", "other").alias("high")).join(texts, "id").groupBy("low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of `percent` / 100 or more.

    Returns a row for each input row: the id (under its own name), n_shingles (its
    set's size), component_id (smallest id reachable by links, its own included)
    and kept (whether it is that row). Words are runs of characters other than
    ASCII white space, with A-Z as a-z. A text with fewer than `shingle_words`
    words has one shingle, the whole sequence.

    Null texts and texts without a word have an empty set and no link. Rows that
    repeat an id are judged each by its own text. A row with a null id gets its
    group's component and is not kept if that has one; a text that no row with an
    id carries is linked with nothing. Other columns are ignored. An empty table
    gives an empty result.
    """
    profiles = stored(shingle_profiles(docs, id_column, text_column, shingle_words), "near-duplicates")
    classes = stored(
        profiles.where("digest is not null and id is not null").groupBy("digest").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
            F.first("bands").alias("bands")), "near-duplicates")

    keyed = classes.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "key"), "near-duplicates")
    involved = members.select("id").distinct()
    candidates = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).join(
        involved, "id")
    # A repeated id may stand for several texts; the class's own is known by its digest.
    texts = stored(
        _with_digest(candidates, shingle_words).join(classes.select("id", "digest"), ["id", "digest"]).dropDuplicates(
            ["id"]).select("id", "text"), "near-duplicates")

    links, labels, tried, turn = None, None, None, 0
    placed = members.select("key", "id", F.col("id").alias("before"), F.col("id").alias("component"))
    while True:
        # All groups draw in one order, so that large ones with common members choose the
        # same centres, and the pairs of their bands coincide.
        draw = F.shiftleft(F.xxhash64("component", F.lit(turn)), 24) + F.pmod(
            F.xxhash64("id", F.lit(turn)), F.lit(1 << 24))
        centres = placed.groupBy("key").agg(
            F.min_by("id", draw).alias("c1"), F.max_by("id", draw).alias("c2"),
            F.min_by("component", draw).alias("p1"), F.max_by("component", draw).alias("p2"),
            F.approx_count_distinct("before").alias("n_before"), F.approx_count_distinct("component").alias("n_now"),
        ).where("p1 <> p2")
        if turn:
            centres = centres.where(F.col("n_now") <= FRUITFUL * F.col("n_before"))
        near = placed.join(centres, "key")
        pairs = near.where("component <> p1").select(F.col("id").alias("a"), F.col("c1").alias("b")).union(
            near.where("component <> p2 and id <> c1").select(F.col("id").alias("a"), F.col("c2").alias("b"))).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "near-duplicates")
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tried = both if tried is None else tried.union(both)
        plausible = _plausible(pairs, classes, percent / 100 - SLACK)
        found = stored(_confirmed(plausible, texts, shingle_words, percent), "near-duplicates")
        if turn == 0:
            placed = members.where("n > 3").select("key", "id", F.col("id").alias("component"))
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        labels, turn = connected_components(links), turn + 1
        placed = stored(placed.select("key", "id", F.col("component").alias("before")).join(
            labels.withColumnRenamed("node", "id"), "id", "left").select(
            "key", "id", "before", F.coalesce("component", "before").alias("component")), "near-duplicates")

    found = stored(_links_left(placed, classes, texts, shingle_words, percent), "near-duplicates")
    if not found.isEmpty():
        labels = connected_components(found if links is None else links.union(found))

    groups = classes.select("digest", F.col("id").alias("component_id"))
    if labels is not None:
        groups = groups.join(labels, groups["component_id"] == labels["node"], "left").select(
            "digest", F.coalesce("component", "component_id").alias("component_id"))
    return profiles.select("id", "n_shingles", "digest").join(groups, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.col("component_id").isNull()).alias("kept"))
