"""Passages that texts share, found by chaining common word seeds.

1. Every text gives a subset of its word k-mers as seeds: the smallest hash of
   each window of neighbouring k-mers. Equal runs of words choose equal seeds.
2. A seed's first text is the one with the smallest id. All others with that seed
   are joined to it, so a passage in a million texts gives a million pairs. The same is
   done with whole runs of as many words as a passage has at least: a passage's seeds may
   have different first texts, or be too few, but a run's first text holds all of it.
3. In each pair of texts with enough common seeds or a common run, matches on a diagonal form
   fragments, and a Fenwick tree chains fragments in order, gaps costing a share
   of their length.
4. Chains are aligned word by word: their ends are extended as long as words
   agree well enough, and gaps are aligned to count the agreeing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.words import hash_words, mix, shingles, text_slices
from loanlens.storage import stored

SEED_WORDS = 6
WINDOW = 8
MIN_SEEDS = 3
GAP_COST = 0.25
# Extension stops once it has lost this many points against its best end; an
# equal word gives one point, an unequal one takes two.
MAX_DROP = 8


def seed_positions(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of a text's seeds. Any WINDOW + SEED_WORDS - 1 equal
    words in a row hold a common seed."""
    if len(words) < SEED_WORDS:
        return words[:0], np.zeros(0, np.int64)
    grams = shingles(words, SEED_WORDS)
    width = min(WINDOW, len(grams))
    chosen = np.unique(np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1)
                       + np.arange(len(grams) - width + 1))
    return grams[chosen], chosen


def _fragments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Runs of matching seeds of two texts as rows (begin in a, begin in b, length).

    The n-th occurrence of a seed in one text matches its n-th in the other."""
    (seeds_a, at_a), (seeds_b, at_b) = seed_positions(a), seed_positions(b)

    def numbered(seeds: np.ndarray) -> np.ndarray:
        order = np.argsort(seeds, kind="stable")
        ranked = seeds[order]
        first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        count = np.arange(len(seeds)) - np.maximum.accumulate(np.where(first, np.arange(len(seeds)), 0))
        out = np.empty(len(seeds), np.uint64)
        out[order] = ranked + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return out

    if not len(seeds_a) or not len(seeds_b):
        return np.zeros((0, 3), np.int64)
    _, i, j = np.intersect1d(numbered(seeds_a), numbered(seeds_b), return_indices=True)
    x, y = at_a[i], at_b[j]
    order = np.lexsort((x, y - x))
    x, y = x[order], y[order]
    apart = np.diff(y - x, prepend=np.iinfo(np.int64).min) != 0
    apart[1:] |= np.diff(x) > WINDOW + SEED_WORDS
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(x)) - 1
    return np.column_stack([x[first], y[first], x[last] + SEED_WORDS - x[first]]) if len(x) else np.zeros((0, 3), int)


def chain_fragments(fragments: np.ndarray) -> list[list[int]]:
    """Disjoint chains of fragments, best first, each ordered in both texts.

    A chain's score is its fragments' length less GAP_COST for each word skipped
    in either text. The Fenwick tree holds, by end in the second text, the best
    score of a chain with that end."""
    n = len(fragments)
    if n == 1:
        return [[0]]
    x, y, length = (fragments[:, k].tolist() for k in range(3))
    ends = sorted({b + k for b, k in zip(y, length)})
    place = np.searchsorted(ends, fragments[:, 1], side="right").tolist()
    own = (np.searchsorted(ends, fragments[:, 1] + fragments[:, 2]) + 1).tolist()
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ends) + 1)
    score, before = [0.0] * n, [-1] * n
    events = sorted([(a, 1, i) for i, a in enumerate(x)] + [(a + k, 0, i) for i, (a, k) in enumerate(zip(x, length))])
    for _, begins, i in events:
        if begins:
            best, k = (float("-inf"), -1), place[i]
            while k > 0:
                best = max(best, tree[k])
                k -= k & -k
            gain = best[0] - GAP_COST * (x[i] + y[i])
            score[i], before[i] = (length[i] + gain, best[1]) if gain > 0 else (length[i], -1)
        else:
            entry, k = (score[i] + GAP_COST * (x[i] + y[i] + 2 * length[i]), i), own[i]
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
    chains, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two word sequences agree from their start, and how many words then do."""
    n, done, lead, equal = min(len(a), len(b)), 0, 0, 0
    best = (0, 0, 0)
    while done < n:
        same = a[done:done + 256][:n - done] == b[done:done + 256][:n - done]
        points = lead + np.cumsum(np.where(same, 1, -2))
        top = np.maximum(np.maximum.accumulate(points), best[0])
        stop = np.flatnonzero(top - points > MAX_DROP)
        reach = stop[0] if len(stop) else len(points)
        if reach and points[:reach].max() > best[0]:
            k = int(points[:reach].argmax())
            best = (int(points[k]), done + k + 1, equal + int(same[:k + 1].sum()))
        if len(stop):
            break
        done, lead, equal = done + len(points), int(points[-1]), equal + int(same.sum())
    return best[1], best[2]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Words of a gap that agree in order."""
    if len(a) == len(b) and (same := int((a == b).sum())) >= len(a) - 2:
        return same
    return sum(m.size for m in SequenceMatcher(None, a.tolist(), b.tolist(), autojunk=False).get_matching_blocks())


def _measured(a: np.ndarray, b: np.ndarray, part: np.ndarray, agreeing: list[int]) -> tuple:
    """The passage around fragments of one chain, extended at both ends, with its identity.

    `agreeing` has the agreeing words of the gap before each fragment."""
    (x0, y0, _), (x1, y1) = part[0], part[-1][:2] + part[-1][2]
    left, equal_left = _extend(a[:x0][::-1], b[:y0][::-1])
    right, equal_right = _extend(a[x1:], b[y1:])
    equal = equal_left + equal_right + sum(agreeing[1:]) + sum(
        _agreeing(a[u:u + length], b[v:v + length]) for u, v, length in part)
    begin, end, begin_b, end_b = (int(k) for k in (x0 - left, x1 + right, y0 - left, y1 + right))
    return begin, end, begin_b, end_b, float(equal / max(end - begin, end_b - begin_b))


def _chained_passages(a: np.ndarray, b: np.ndarray, min_words: int, min_identity: float) -> list[tuple]:
    """The passages of all chains. A chain is split at gaps whose words don't agree: at as
    many as leave a passage, beginning with all that an extension would not cross."""
    fragments = _fragments(a, b)
    found = []
    for chain in chain_fragments(fragments) if len(fragments) else []:
        part = fragments[chain]
        begin, end, *_ = _measured(a, b, part, [])
        if end - begin < min_words:
            continue
        agreeing, lost = [0], [0]
        for (u, v, k), (x, y, _) in zip(part, part[1:]):
            agreeing.append(_agreeing(a[u + k:x], b[v + k:y]))
            lost.append(max(x - u - k, y - v - k) - agreeing[-1])
        limit = MAX_DROP // 2
        while True:
            cuts = [0, *(i for i, n in enumerate(lost) if n > limit), len(part)]
            passages = [_measured(a, b, part[i:j], agreeing[i:j]) for i, j in zip(cuts, cuts[1:])]
            good = [p for p in passages if p[1] - p[0] >= min_words and p[4] >= min_identity]
            if good or len(cuts) == 2:
                break
            limit *= 2
        found += good
    return found


def shared_passages(a: np.ndarray, b: np.ndarray, min_words: int, min_identity: float) -> list[tuple]:
    """Passages of word sequence a that b holds too: (begin, end, begin in b, end in b, identity).

    What is found is taken out of a, and the rest is matched again, so that a second copy
    of the same passage is found as well."""
    rest, found, open_words = a.copy(), [], np.ones(len(a), bool)
    while open_words.sum() >= min_words and (more := _chained_passages(rest, b, min_words, min_identity)):
        found += more
        for begin, end, *_ in more:
            rest[begin:end] = np.arange(begin, end)
            open_words[begin:end] = False
    return found


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` words, by doubling: few steps for long runs."""
    if len(words) < size:
        return words[:0]
    power, width = words, 1
    while 2 * width <= size:
        power, width = mix(mix(power[:-width]) + power[width:]), 2 * width
    # Two runs of that width, overlapping where needed, cover the whole one.
    return mix(mix(power[:len(words) - size + 1]) + power[size - width:])


def _shared_runs(words: np.ndarray, shared: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs that another text may hold: all seeds chosen inside are `shared` ones."""
    runs, inside = _runs(words, size), size - SEED_WORDS - WINDOW + 2
    if inside > 0 and len(runs):
        grams = shingles(words, SEED_WORDS)
        alone = ~np.isin(np.lib.stride_tricks.sliding_window_view(grams, WINDOW).min(axis=1), shared)
        count = np.concatenate([[0], np.cumsum(alone)])
        runs = runs[count[inside:] == count[:-inside]]
    return np.unique(runs)


def _with_first(seeds: DataFrame) -> DataFrame:
    """Rows (seed, id, first_id) of the seeds that several texts hold."""
    firsts = seeds.groupBy("seed").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where(
        "first_id <> last_id").select("seed", "first_id")
    return seeds.join(firsts, "seed")


def _seeds(docs: DataFrame, run_words: int | None = None) -> DataFrame:
    """Rows (seed, id): each text's distinct seeds, or its runs of `run_words` words whose
    seeds are all in the column `shared`."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for begin, texts in text_slices(batch.column(1)):
                words, _, _, bounds = hash_words(texts)
                parts = [words[i:j] for i, j in zip(bounds, bounds[1:])]
                if run_words is None:
                    seeds = [np.unique(seed_positions(part)[0]) for part in parts]
                else:
                    seeds = [_shared_runs(part, batch.column(2)[begin + k].values.to_numpy().view(np.uint64), run_words)
                             for k, part in enumerate(parts)]
                owner = np.repeat(ids[begin:begin + len(texts)], [len(s) for s in seeds])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(seeds).view(np.int64)), pa.array(owner)], names=["seed", "id"])

    return docs.mapInArrow(pick, "seed long, id long")


PASSAGE_FIELDS = ("begin_char long, end_char long, n_words long, first_begin_char long, first_end_char long, "
                  "identity double")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, min_words: int = 50,
                      min_identity: float = 0.8) -> DataFrame:
    """Passages of `min_words` words or more that an earlier text holds as well.

    Returns a row for each passage and earlier text: the id (under its own name),
    first_id (the earlier text with that passage), begin_char and end_char (its
    code points in the text, end exclusive), n_words, first_begin_char and
    first_end_char (where the earlier text has it) and identity, the share of
    equal words. Of texts that share a passage the one with the smallest id has no
    row for it; the others point at that one. Words are runs of characters other
    than ASCII white space, with A-Z as a-z.

    Null texts and ids, and texts under `min_words` words, give no row. Of rows
    that repeat an id, the longest text counts (the greatest of equal length).
    Repeats within one text are not looked for. Other columns are ignored. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        "id is not null and text is not null")
    shared = stored(_with_first(_seeds(docs)), "passages")
    runs = _seeds(docs.join(shared.groupBy("id").agg(F.collect_list("seed").alias("shared")), "id"), min_words)
    pairs = stored(shared.where("id <> first_id").groupBy("id", "first_id").agg(F.count("*").alias("n")).where(
        F.col("n") >= MIN_SEEDS).select("id", "first_id").union(
        _with_first(runs).where("id <> first_id").select("id", "first_id")).distinct(), "passages")
    involved = pairs.select("id").union(pairs.select("first_id")).distinct()
    texts = stored(docs.join(involved, "id").groupBy("id").agg(
        F.max(F.struct(F.length("text").alias("n"), "text")).alias("t")).select("id", "t.text"), "passages")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, first, *pair in zip(*(batch.column(k).to_pylist() for k in ("id", "first_id", "text", "first_text"))):
                raw = [t.encode() for t in pair]
                words, begins, ends, (_, cut, _) = hash_words(raw)
                for a, b, c, d, identity in shared_passages(words[:cut], words[cut:], min_words, min_identity):
                    at = [len(raw[k][:p].decode()) for k, p in (
                        (0, begins[a]), (0, ends[b - 1]), (1, begins[cut + c]), (1, ends[cut + d - 1]))]
                    rows.append((i, first, at[0], at[1], b - a, at[2], at[3], identity))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    names = ["id", "first_id", *(f.split()[0] for f in PASSAGE_FIELDS.split(", "))]
    found = pairs.join(texts, "id").join(
        texts.select(F.col("id").alias("first_id"), F.col("text").alias("first_text")), "first_id").mapInArrow(
        align, f"id long, first_id long, {PASSAGE_FIELDS}")
    return found.withColumnRenamed("id", id_column)


def cut_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The texts without the given passages (rows of `repeated_passages`), so that
    each passage stays in its first text only. All other columns, and texts without
    a passage, stay as they are; what is left of a cut text is trimmed."""
    spans = passages.groupBy(F.col(id_column).alias("_cut_id")).agg(
        F.sort_array(F.collect_set(F.struct("begin_char", "end_char"))).alias("_cuts"))
    # Folds the sorted spans into the text between them.
    kept = F.aggregate(
        "_cuts", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
        lambda done, cut: F.struct(
            F.greatest(done["at"], cut["end_char"]).alias("at"),
            F.concat(done["text"], F.substring(F.col(text_column), done["at"].cast("int") + 1, F.greatest(
                cut["begin_char"] - done["at"], F.lit(0)).cast("int"))).alias("text")),
        lambda done: F.btrim(F.concat(done["text"], F.substring(
            F.col(text_column), done["at"].cast("int") + 1, F.length(text_column))), F.lit(" \t\n\r")))
    return docs.join(spans, docs[id_column] == spans["_cut_id"], "left").withColumn(
        text_column, F.when(F.col("_cuts").isNull(), F.col(text_column)).otherwise(kept)).drop("_cut_id", "_cuts")
