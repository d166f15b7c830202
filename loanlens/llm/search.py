"""Ranked lexical search: the best texts for each query, by exact whole-number scores.

A text's score for a query is an inner product: each term of the query has a weight,
each term of the text an impact. The search follows LEMP (Teflioudi, Gemulla and
Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015):

1. One pass over the texts counts the queries' terms in each and, for the weights, in
   all of them. Only these counts are kept.
2. Each task orders impact vectors by length and cuts them into buckets. By the
   Cauchy-Schwarz inequality, a query skips a bucket, and so all that follow, once its
   longest vector can't reach the query's worst score held so far.
3. Inside a bucket, a query first reads its strongest terms only: a text with none of
   them stays below that score even with the bucket's largest impact on all others. What
   is left is bounded the same way, and the survivors are scored in whole numbers.
4. Each task gives its best texts for each query, and a window ranks those.

For lengths, both sides take the root of a term's weight. That leaves scores as they are
and gives common words short coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.words import hash_words, text_slices
from loanlens.storage import stored

BUCKET = 4096
# Queries searched for in one pass over the texts.
QUERIES = 1000
# ASCII characters other than letters and digits end a term.
_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and where each text's begin (with the total)."""
    hashes, _, _, bounds = hash_words([t.translate(_TERMS) for t in texts])
    return hashes, bounds


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each text (id, text): n, its number of terms, and places in the sorted vocabulary
    with their counts (terms, counts)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1)):
                hashes, bounds = _terms(texts)
                place = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
                known = np.flatnonzero(vocabulary[place] == hashes) if len(vocabulary) else place[:0]
                owner = np.searchsorted(bounds, known, side="right") - 1
                keys, counts = np.unique(owner * max(1, len(vocabulary)) + place[known], return_counts=True)
                owner, term = np.divmod(keys, max(1, len(vocabulary)))
                offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts))], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>")


@dataclass
class Corpus:
    """Counts over all texts: how many have a term, all their terms, and the texts with each query term."""

    texts: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.texts + 2) / (2 * self.holding + 1))).astype(np.int64)

    def impacts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The impact of a term found `counts` times in a text of n terms."""
        length = 50 + 50 * n * self.texts // max(1, self.terms)
        return 1_000_000_000 * counts // (1000 * counts + 20 * length)


def count_corpus(counted: DataFrame, size: int) -> Corpus:
    """Adds up the counts of all texts; each task sends one number for each query term."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 2, np.int64)
        for batch in batches:
            n = batch.column(0).to_numpy()
            sums[:size] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=size)
            sums[size:] += (n > 0).sum(), n.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(sums)], names=["place", "total"])

    sums = np.zeros(size + 2, np.int64)
    for r in counted.select("n", "terms").mapInArrow(total, "place long, total long").groupBy("place").agg(
            F.sum("total").alias("total")).collect():
        sums[r["place"]] = r["total"]
    return Corpus(int(sums[-2]), int(sums[-1]), sums[:size])


@dataclass
class Best:
    """The best texts found so far for a query."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self) -> int:
        """What a text must score to be among them; an equal score may do, by its id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


class Bucket:
    """Impact vectors of texts, by text and by term."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, end: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        """first and end: where each text's entries lie in terms and impacts."""
        self.ids, n = ids, end - first
        self.first = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(first - self.first[:-1], n) + np.arange(self.first[-1])
        self.terms, self.impacts = terms[at], impacts[at]
        order = np.argsort(self.terms, kind="stable")
        self.text, self.by_term = np.repeat(np.arange(len(ids)), n)[order], self.impacts[order]
        self.bounds = np.searchsorted(self.terms[order], np.arange(size + 1))
        self.largest = np.zeros(size, np.int64)
        present = np.flatnonzero(np.diff(self.bounds))
        if len(present):
            self.largest[present] = np.maximum.reduceat(self.by_term, self.bounds[present])

    def survivors(self, query: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """Texts that may score `least` or more for the terms of a query."""
        bound = weights[query] * self.largest[query]
        order = np.argsort(-bound, kind="stable")
        beyond = bound.sum() - np.cumsum(bound[order])
        if bound.sum() < least:
            return order[:0]
        strong = order[:int(np.argmax(beyond < least)) + 1]
        score = np.zeros(len(self.ids), np.int64)
        for term in query[strong]:
            part = slice(self.bounds[term], self.bounds[term + 1])
            score[self.text[part]] += weights[term] * self.by_term[part]
        return np.flatnonzero((score > 0) & (score + beyond[len(strong) - 1] >= least))

    def scores(self, texts: np.ndarray, own_weights: np.ndarray) -> np.ndarray:
        """Exact scores of texts, each with a term at least; weights are 0 outside the query."""
        n = self.first[texts + 1] - self.first[texts]
        begin = np.cumsum(n) - n
        at = np.repeat(self.first[texts] - begin, n) + np.arange(n.sum())
        return np.add.reduceat(own_weights[self.terms[at]] * self.impacts[at], begin)


def search_vectors(batches: Iterator[pa.RecordBatch], corpus: Corpus, queries: list[np.ndarray], k: int) -> list[Best]:
    """The k best texts of some batches of term counts for each query, a list of distinct terms."""
    weights, size = corpus.weights(), len(corpus.holding)
    best = [Best(k) for _ in queries]
    lengths = np.sqrt([weights[q].sum() for q in queries])
    for batch in batches:
        n, offsets = batch.column(1).to_numpy(), batch.column(2).offsets.to_numpy()
        terms, per_text = batch.column(2).flatten().to_numpy(), np.diff(offsets)
        impacts = corpus.impacts(np.repeat(n, per_text), batch.column(3).flatten().to_numpy())
        ids, first = batch.column(0).to_numpy(), offsets[:-1] - offsets[0]
        sums = np.concatenate([[0.0], np.cumsum(weights[terms] * impacts.astype(float) ** 2)])
        # A little longer than they are, for what rounding may have taken.
        norms = np.sqrt(np.maximum(0, sums[first + per_text] - sums[first]) + 1e-12 * sums[-1]) * (1 + 1e-9)
        order = np.argsort(-norms, kind="stable")
        order = order[per_text[order] > 0]
        live = np.arange(len(queries))
        for begin in range(0, len(order), BUCKET):
            texts = order[begin:begin + BUCKET]
            live = live[lengths[live] * norms[texts[0]] >= [best[q].least() for q in live]]
            if not len(live):
                break
            bucket = Bucket(ids[texts], first[texts], first[texts] + per_text[texts], terms, impacts, size)
            own = np.zeros(size, np.int64)
            for q in live:
                found = bucket.survivors(queries[q], weights, best[q].least())
                if len(found):
                    own[queries[q]] = weights[queries[q]]
                    scores = bucket.scores(found, own)
                    own[queries[q]] = 0
                    good = scores >= best[q].least()
                    best[q].add(scores[good], bucket.ids[found[good]])
    return best


def ranked_search(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  query_column: str = "item_id", query_text_column: str = "text", *, k: int = 50) -> DataFrame:
    """The k texts with the highest score above 0 for each query.

    Terms are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z.
    A term that h of N texts hold weighs floor(1000 ln((2N + 2) / (2h + 1))). Its impact in a
    text grows with its count there and falls with the text's length (Corpus.impacts).
    Returns the query's id and the text's (under their own names), rank (from 1) and score.
    Equal scores rank by ascending id.

    Null texts and those without a term are never found and don't count in N; a query
    without a term finds nothing. Rows that repeat a text's id are ranked each on its own;
    rows without an id are left out of the result, though they count. Repeated rows of a
    query count once; one id with several texts is one query for all their terms. Other
    columns are ignored. Empty tables give an empty result. Terms are told apart by 64-bit
    hashes. Queries are searched for QUERIES at a time.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_column).cast("long").alias("query"), F.col(query_text_column).alias("text")).where(
        "text is not null").distinct()
    rounds = max(1, -(-asked.select("query").distinct().count() // QUERIES))
    found = []
    for part in range(rounds):
        terms: dict[int | None, np.ndarray] = {}
        for r in asked.where(F.pmod(F.xxhash64("query"), F.lit(rounds)) == part).collect():
            terms[r["query"]] = np.union1d(terms.get(r["query"], np.zeros(0, np.uint64)), _terms([r["text"].encode()])[0])
        found.append(_search(texts, terms, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias(query_column), "rank", F.col("id").alias(id_column), "score")


def _search(texts: DataFrame, queries: dict[int | None, np.ndarray], k: int) -> DataFrame:
    """The best texts of each task for each query, given by its distinct term hashes."""
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *queries.values()]))
    counted = stored(term_counts(texts, vocabulary), "search")
    corpus = count_corpus(counted, len(vocabulary))
    places = [np.searchsorted(vocabulary, q) for q in queries.values()]
    names = list(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = search_vectors(batches, corpus, places, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array([q for q, b in zip(names, best) for _ in b.ids], pa.int64()),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(b.ids for b in best)])),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(b.scores for b in best)]))], names=["query", "id", "score"])

    return counted.where("id is not null").mapInArrow(search, "query long, id long, score long")
