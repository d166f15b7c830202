"""Words of texts as 64-bit hashes, computed for many texts at a time.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z. A text's bytes become one NumPy
array, and a word's hash is a difference of prefix sums over it, so no Python
code runs for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed together; longer texts are hashed on their own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class _Powers:
    """Powers of the base and of its inverse, as far as any text needed them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << int(n).bit_length()
            factors = np.full((2, size), [[_BASE], [_INVERSE]], np.uint64)
            factors[:, 0] = 1
            cls.up, cls.down = np.multiply.accumulate(factors, axis=1)
        return cls.up, cls.down


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column in runs of about `limit` bytes, each with the index of its first."""
    begin, held, size = 0, [], 0
    for i, text in enumerate(column.cast(pa.binary())):
        value = text.as_py() or b""
        if held and size + len(value) > limit:
            yield begin, held
            begin, held, size = i, [], 0
        held.append(value)
        size += len(value)
    if held:
        yield begin, held


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: hashes, first and end bytes within their text, and
    for each text the index of its first word (with the total as last entry)."""
    raw = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).view(np.int8)))
    first, end = edge[::2], edge[1::2]
    up, down = _Powers.upto(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[raw] * up[:len(raw)], dtype=np.uint64)])
    hashes = mix((sums[end] - sums[first]) * down[first])
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(first, starts)
    shift = np.repeat(starts[:-1], np.diff(bounds))
    return hashes, first - shift, end - shift, bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` words of one text, in order; of the whole
    sequence where the text has fewer words, and none where it has no word."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total + words[k:len(words) - width + 1 + k])
    return total
