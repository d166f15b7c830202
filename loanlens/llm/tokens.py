"""Texts as token ids of a tokenizers file.

A vocabulary whose words never span white space encodes a text as the encodings
of its words in a row. Each worker therefore remembers the ids of the words it met
and asks the library only for new ones, many at a time with a mark between them.
Texts are split and their different words found by Arrow, and the ids laid out by
NumPy, so Python looks up each different word of a few megabytes of text once.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
# Words a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000
# A control character that stands between words encoded together, and their number.
MARK, TOGETHER = "\x01", 64
# ASCII punctuation but the apostrophe, which belongs to contractions.
PUNCTUATION = string.punctuation.replace("'", "")
# Text encoded at a time; longer texts are encoded on their own.
TEXT_BYTES = 1 << 22


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizers file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class TextEncoder:
    """Texts to ids without special tokens, two bytes each (little-endian)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has ids beyond two bytes")
        mark = self._ids_of([MARK])[0]
        if len(mark) != 1:
            raise ValueError(f"{path} has no id of its own for the mark between words")
        self.mark = mark[0]
        # Whether letter case and a space before punctuation make no difference to the ids.
        same = lambda a, b: all(x.tolist() == y.tolist() for x, y in zip(self._ids_of(a), self._ids_of(b)))
        self.plain = same(["MiXeD"], ["mixed"]) and same(
            [f"ab{c}{c}x" for c in PUNCTUATION], [f"ab {c}{c}x" for c in PUNCTUATION])
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self._forget()

    def _forget(self) -> None:
        # Each known word's number, and where the ids of each number begin and end in the pool.
        self.number: dict[str, int] = {}
        self.pool, self.ends = np.zeros(0, "<u2"), np.zeros(1, np.int64)

    def _ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u2") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        marked = [w for w in words if MARK in w or not w]
        plain = [w for w in words if w and MARK not in w]
        ids, between = self._ids_of(marked), f" {MARK} "
        ends = np.cumsum([len(x) for x in ids], dtype=np.int64)
        if plain:
            joined = np.concatenate(self._ids_of([
                between.join(plain[k:k + TOGETHER]) + between for k in range(0, len(plain), TOGETHER)]))
            at = np.flatnonzero(joined == self.mark)
            if len(at) != len(plain):
                raise ValueError("the vocabulary joins words across white space")
            ends = np.concatenate([ends, at - np.arange(len(at)) + (ends[-1] if len(ends) else 0)])
            ids.append(np.delete(joined, at))
        self.number.update(zip(marked + plain, range(len(self.number), len(self.number) + len(words))))
        self.ends = np.concatenate([self.ends, ends + len(self.pool)])
        self.pool = np.concatenate([self.pool, *ids])

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids and fewer different words: in lower case, and punctuation apart."""
        if not self.plain or self.special and pc.any(
                pc.match_substring_regex(texts, self.special, ignore_case=True)).as_py():
            return texts
        return pc.replace_substring_regex(pc.ascii_lower(texts), f"([a-z])([{re.escape(PUNCTUATION)}])", r"\1 \2")

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text and then `end_id`, as bytes; a null text is empty."""
        split = pc.ascii_split_whitespace(self._simplified(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        if len(self.number) > REMEMBERED:
            self._forget()
        self._learn([w for w in different if w not in self.number])
        word = np.fromiter(map(self.number.__getitem__, different), np.int64, len(different))[words.indices.to_numpy()]
        first, n = self.ends[word], self.ends[word + 1] - self.ends[word]
        before = np.concatenate([[0], np.cumsum(n)])
        ids = self.pool[np.repeat(first - before[:-1], n) + np.arange(before[-1])]
        offsets = split.offsets.to_numpy()
        ends = before[offsets[1:] - offsets[0]]
        data = np.insert(ids, ends, end_id).astype("<u2")
        places = np.concatenate([[0], 2 * (ends + np.arange(1, len(ends) + 1))])
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


@cache
def shared_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, with the words they met."""
    return TextEncoder(path)


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size()


def tokenize(docs: DataFrame, id_column: str, text_column: str, path: str, end_id: int) -> DataFrame:
    """Rows (id, ids): each text's ids and then `end_id`, two bytes each; null texts are empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < len(batch):
                done = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, done + TEXT_BYTES, side="right")))
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([part.column(0), encoder.encode(part.column(1), end_id)], names=["id", "ids"])
                begin = end

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        encode, "id long, ids binary")


def token_counts(tokenized: DataFrame, size: int, once_a_text: bool = False) -> np.ndarray:
    """How often each id of a vocabulary occurs, or in how many texts. Tasks count on
    their own; only one number for each id and task leaves them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            texts = [np.frombuffer(ids, "<u2") for ids in batch.column(0).to_pylist()]
            if once_a_text:
                texts = [np.unique(ids) for ids in texts]
            if texts:
                total += np.bincount(np.concatenate(texts), minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["token", "n"])

    out = np.zeros(size, np.int64)
    for token, n in tokenized.select("ids").mapInArrow(count, "token long, n long").groupBy("token").sum("n").collect():
        out[token] = n
    return out
