"""Language identification by error-correcting output codes.

Every language has a codeword of several bits. For each bit, a linear classifier
over hashed byte n-grams tells the languages with that bit set from the others. A
text's bits are decoded as a whole: each codeword pays a loss for every bit that
contradicts it, weighted by how well that bit's classifier does on texts outside its
counts, and the cheapest codeword wins. So one wrong bit does not decide a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.words import mix, text_slices

FEATURES = 1 << 15
NGRAM_BYTES = 3
# Codewords are long enough that two of them differ in about half of the bits.
MIN_BITS = 15
# Below this probability of the best language, a text counts as ambiguous.
CLEAR = 0.75
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def ngram_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of all texts in a row, and where each text's begin. Texts are
    set between spaces, so the shortest ones have n-grams too."""
    raw = _LOWER[np.frombuffer(b"".join(b"  " + t + b" " for t in texts), np.uint8)]
    value = raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:]
    grams = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)).astype(np.int64)
    return grams, np.cumsum([0, *(len(t) + 3 for t in texts[:-1])])


def codewords(n_languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: no bit is the same for all, and the rows
    with the largest distance between the closest two out of many drawn."""
    if n_languages < 2:
        return np.ones((n_languages, 1))
    bits = max(MIN_BITS, 4 * n_languages.bit_length())
    best, far = None, -1
    for draw in range(200):
        seeds = np.arange(n_languages * bits, dtype=np.uint64) + np.uint64(draw << 32)
        code = np.where(mix(seeds).reshape(n_languages, bits) & np.uint64(1), 1.0, -1.0)
        code[0, np.abs(code.sum(axis=0)) == n_languages] *= -1
        gap = code @ code.T
        np.fill_diagonal(gap, -bits)
        if -gap.max() > far or best is None:
            best, far = code, -gap.max()
    return best


class LanguageModel:
    """Codewords and the weights of their bits' classifiers."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """counts: n-grams of each language, a row each."""
        self.languages, self.code = languages, codewords(len(languages))
        smooth = counts + counts.sum(axis=0, keepdims=True) / max(1.0, counts.sum()) * 1000 + 0.01
        share = smooth / smooth.sum(axis=1, keepdims=True)
        side = lambda sign: ((self.code == sign).T.astype(float) @ share) / np.maximum(
            (self.code == sign).sum(axis=0), 1)[:, None]
        ratio = np.log(np.maximum(side(1.0), 1e-12)) - np.log(np.maximum(side(-1.0), 1e-12))
        self.weights = np.ascontiguousarray(ratio.T, np.float32) if len(languages) > 1 else np.zeros(
            (FEATURES, 1), np.float32)
        self.trust = np.ones(self.code.shape[1])

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Each bit's evidence for each text: positive for a set bit. It grows with the
        square root of the length, as neighbouring n-grams are not independent."""
        grams, first = ngram_features(texts)
        first = np.minimum(first, len(grams) - 1)
        total = np.add.reduceat(self.weights[grams], first, axis=0, dtype=np.float64)
        return total / np.sqrt(np.diff(np.append(first, len(grams))))[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Probabilities of the languages: the less a codeword loses, the likelier."""
        loss = np.stack([np.logaddexp(0, -margins * word) @ self.trust for word in self.code], axis=1)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return chance / chance.sum(axis=1, keepdims=True)


def train(labelled: DataFrame) -> LanguageModel:
    """A model from rows (text, lang, check): rows with `check` weigh the bits, the others
    are counted. Every row is used in whole; only counts leave the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for begin, texts in text_slices(batch.column(0)):
                for lang in set(langs[begin:begin + len(texts)]):
                    own = [t for t, x in zip(texts, langs[begin:]) if x == lang]
                    found = np.bincount(ngram_features(own)[0], minlength=FEATURES)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], names=["lang", "gram", "n"])

    summed = labelled.where("not check").select("text", "lang").mapInArrow(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in summed})
    counts = np.zeros((len(languages), FEATURES))
    place = {lang: k for k, lang in enumerate(languages)}
    for lang, gram, n in summed:
        counts[place[lang], gram] = n
    model = LanguageModel(languages, counts)
    if len(languages) < 2:
        return model

    def review(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, n = np.zeros(model.code.shape[1]), 0
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for begin, texts in text_slices(batch.column(0)):
                pairs = [(t, place[x]) for t, x in zip(texts, langs[begin:]) if x in place]
                if pairs:
                    right += (model.margins([t for t, _ in pairs]) * model.code[[k for _, k in pairs]] > 0).sum(axis=0)
                    n += len(pairs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(right))), pa.array(right), pa.array([n] * len(right))], names=["bit", "right", "n"])

    for bit, right, n in labelled.where("check").select("text", "lang").mapInArrow(
            review, "bit long, right double, n long").groupBy("bit").agg(F.sum("right"), F.sum("n")).collect():
        # The usual weight of a classifier by its error rate, kept finite.
        error = (n - right + 1) / (n + 2)
        model.trust[bit] = max(0.0, 0.5 * np.log((1 - error) / error))
    model.trust /= max(model.trust.max(), 1e-9)
    return model


def identify_languages(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> DataFrame:
    """The language of each text, learned from the rows where `learn_from` holds.

    Returns a row for each input row: the id (under its own name), lang_pred, score
    (the probability of that language, 0 to 1) and ambiguous (whether it is below
    CLEAR). Labels are used to learn only, never to predict.

    Texts that are null or have no letter get `und` and score 0, and are not learned
    from; nor are rows with a null label. Without any row to learn from, every text gets
    `und`. Rows that repeat an id are judged each by its own text. Other columns are
    ignored. An empty table gives an empty result.
    """
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    known = docs.where(learn_from & letters & F.col(lang_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(lang_column).alias("lang"),
        (F.pmod(F.xxhash64(text_column), F.lit(8)) == 0).alias("check"))
    model = train(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable = batch.column(2).to_numpy(zero_copy_only=False)
            for begin, texts in text_slices(batch.column(1)):
                judged = readable[begin:begin + len(texts)] & bool(model.languages)
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                if judged.any():
                    chance = model.decode(model.margins([t for t, x in zip(texts, judged) if x]))
                    best[judged], score[judged] = chance.argmax(axis=1), chance.max(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(begin, len(texts)),
                    pa.array([model.languages[k] if x else UNDETERMINED for k, x in zip(best, judged)], pa.string()),
                    pa.array(score), pa.array(score < CLEAR)], names=["id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       letters.alias("readable")).mapInArrow(
        predict, "id long, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_column)
