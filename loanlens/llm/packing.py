"""Packing related texts into training sequences by lexical retrieval.

1. Texts become token ids. Whole windows of long texts are sequences of their own;
   what is left of each text is an item shorter than a window.
2. Items are ordered by the smallest hash of their rarer tokens, so that texts with
   common words come to lie near each other, and the order is cut into equal parts.
3. Each part is packed in shards of a fixed number of items. A shard has an inverted
   index with BM25 weights. An unused item starts a window; its best unused
   neighbours fill it, and the one that reaches over the end is cut there. What
   is cut off starts the next window.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tokens import token_counts, tokenize, vocabulary_path, vocabulary_size
from loanlens.llm.words import mix
from loanlens.storage import stored

SEQUENCE = 2048
SHARD_ITEMS = 1024
# The usual BM25 constants: saturation of repeated terms and weight of an item's length.
K1, B = 1.2, 0.75
# The last, unfilled window of a part is cut at powers of two down to this length.
SHORTEST = 64
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return crc32(ids.astype("<u4").tobytes())


class _Shard:
    """A BM25 index of items, and which of them are unused."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray):
        sizes = np.array([len(ids) for ids in items])
        owner = np.repeat(np.arange(len(items)), sizes)
        key, count = np.unique(np.concatenate(items).astype(np.int64) * len(items) + owner, return_counts=True)
        term, self.item = np.divmod(key, len(items))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.weight = weights[term] * count * (K1 + 1) / (count + norm[self.item])
        self.first = np.searchsorted(term, np.arange(len(weights) + 1))
        self.unused = np.ones(len(items), bool)
        # The same pairs by item: its distinct terms.
        self.terms = term[np.argsort(self.item.astype(np.uint16), kind="stable")]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(self.item, minlength=len(items)))])

    def neighbours(self, i: int) -> np.ndarray:
        """Unused items, those most like item i first."""
        terms = self.terms[self.bounds[i]:self.bounds[i + 1]]
        begin, end = self.first[terms], self.first[terms + 1]
        n = end - begin
        at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        score = np.bincount(self.item[at], self.weight[at], len(self.unused))
        unused = np.flatnonzero(self.unused)
        return unused[np.argsort(-score[unused], kind="stable")]


class _Packer:
    """Pieces laid into windows, one window after the other."""

    def __init__(self, part: int):
        self.sequence, self.room, self.rows = part << 32, SEQUENCE, []
        self.whole_sequence = self.sequence + (1 << 31)

    def whole(self, doc: int | None, ids: np.ndarray, total: int) -> list[list]:
        """Full windows of one text, numbered apart from those being filled."""
        rows = [[doc, k, SEQUENCE, ids_crc32(ids[k:k + SEQUENCE]), total, self.whole_sequence + k // SEQUENCE, 0,
                 ids[k:k + SEQUENCE]] for k in range(0, len(ids), SEQUENCE)]
        self.whole_sequence += len(rows)
        return rows

    def add(self, doc: int | None, start: int, ids: np.ndarray, total: int) -> None:
        """Lays ids into the open window and, beyond its end, into the next ones."""
        while len(ids):
            piece = ids[:self.room]
            self.rows.append([doc, start, len(piece), ids_crc32(piece), total, self.sequence, SEQUENCE - self.room, piece])
            self.room -= len(piece)
            if not self.room:
                self.sequence, self.room = self.sequence + 1, SEQUENCE
            ids, start = ids[len(piece):], start + len(piece)

    def take(self, all_rows: bool = False) -> list[list]:
        """The finished windows' rows, or all with the last window cut at powers of two."""
        done = [r for r in self.rows if r[5] < self.sequence]
        last = self.rows[len(done):]
        if not all_rows:
            self.rows = last
            return done
        left, sequence, offset = SEQUENCE - self.room, self.sequence, 0
        for doc, start, _, _, total, _, _, ids in last:
            while len(ids):
                power = 1 << (left.bit_length() - 1)
                limit = power if power >= SHORTEST else left
                piece = ids[:limit - offset]
                done.append([doc, start, len(piece), ids_crc32(piece), total, sequence, offset, piece])
                ids, start, offset = ids[len(piece):], start + len(piece), offset + len(piece)
                if offset == limit:
                    left, sequence, offset = left - limit, sequence + 1, 0
        return done


def pack_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, vocabulary: str | None = None,
               end_id: int = 1) -> DataFrame:
    """Sequences of at most 2048 tokens, each filled with texts that share rare words.

    Returns a row for each piece of a text: the id (under its own name), start (its
    text's tokens before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), doc_tokens (its text's tokens, end id included), sequence_id,
    offset (in the sequence) and ids. Every token lies in exactly one piece. A
    sequence is full or, at the end of a part, as long as a power of two, except for
    a rest under 64 tokens.

    `vocabulary` is a tokenizers file; without it the one in the folder TOKENIZER_DIR
    names is used. Null and empty texts have the end id only. Null ids and rows that
    repeat an id are packed as texts of their own. Other columns are ignored. An empty
    table gives an empty result.
    """
    path = vocabulary or vocabulary_path()
    size = vocabulary_size(path)
    tokenized = stored(tokenize(docs, id_column, text_column, path, end_id), "packing")
    found = token_counts(tokenized, size, once_a_text=True)
    n_docs = tokenized.count()
    weights = np.log1p((n_docs - found + 0.5) / (found + 0.5))
    # Tokens of every tenth text or more don't tell which texts belong together.
    places = np.where(found * 10 < n_docs, mix(np.arange(size, dtype=np.uint64)) >> np.uint64(1), np.uint64(2**63 - 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids = np.frombuffer(b"".join(texts), "<u2")
            # No text is empty, as each has the end id.
            first = np.cumsum([0, *map(len, texts[:-1])]) // 2
            near = np.minimum.reduceat(places[ids], first) if texts else []
            yield batch.append_column("near", pa.array(near, pa.int64()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, waiting = None, []

        def out(rows: list[list]) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(rows), 4096):
                *columns, ids = zip(*rows[k:k + 4096])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=[*(f.split()[0] for f in PIECES.split(", ")), "ids"])

        def fill() -> None:
            shard = _Shard([ids for _, _, ids, _ in waiting], weights)
            for seed in range(len(waiting)):
                if not shard.unused[seed]:
                    continue
                order = shard.neighbours(seed)
                window = packer.sequence
                for i in (seed, *order[order != seed]):
                    shard.unused[i] = False
                    packer.add(*waiting[i])
                    if packer.sequence > window:
                        break
            waiting.clear()

        for batch in batches:
            for part, doc, raw in zip(*(batch.column(k).to_pylist() for k in ("part", "id", "ids"))):
                packer = packer or _Packer(part)
                ids = np.frombuffer(raw, "<u2")
                whole = len(ids) // SEQUENCE * SEQUENCE
                if whole:
                    yield from out(packer.whole(doc, ids[:whole], len(ids)))
                if whole < len(ids):
                    waiting.append((doc, whole, ids[whole:], len(ids)))
                if len(waiting) == SHARD_ITEMS:
                    fill()
                    yield from out(packer.take())
        if waiting:
            fill()
        if packer:
            yield from out(packer.take(all_rows=True))

    ordered = stored(tokenized.mapInArrow(place, "id long, ids binary, near long"), "packing").repartitionByRange(
        "near", F.crc32("ids"), "id").sortWithinPartitions("near", F.crc32("ids"), "id")
    packed = ordered.select(F.spark_partition_id().cast("long").alias("part"), "id", "ids").mapInArrow(
        pack, f"{PIECES}, ids binary")
    return packed.withColumnRenamed("doc_id", id_column)
