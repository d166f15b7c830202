"""Quality of texts by attention over their passages.

A text is a bag of passages, and only the bag has a label: a poor text may have one poor
passage among good ones. After Ilse, Tomczak and Welling, "Attention-based Deep Multiple
Instance Learning" (2018), every passage is encoded, a gated attention learns from the
labels of whole texts how much each passage matters, and the weighted sum of the passages'
codes decides. Encoder, attention and classifier are trained together.

Training takes place in one task, on a bounded sample of labelled texts. All texts are
then scored in parallel, in whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.words import text_slices

# Labelled texts to learn from, at most, and the longest of them in characters.
MAX_LABELLED, MAX_LABELLED_CHARS = 4000, 50_000
PASSAGE_BYTES = 512
# Passages encoded at a time.
PASSAGES = 2048
BUCKETS, CODE, GATES = 1024, 32, 16
EPOCHS, TEXTS_PER_STEP, STEP, DECAY = 12, 32, 0.01, 1e-4

_SPACED = np.arange(256, dtype=np.uint64)
_SPACED[[9, 10, 11, 12, 13]] = 32
_SPACED[ord("0"):ord("9") + 1] = ord("0")


def passage_features(text: bytes) -> Iterator[np.ndarray]:
    """What is known of each passage, for up to PASSAGES passages at a time: the frequencies of its
    hashed byte trigrams as a unit vector, the share of different ones among them, which is low where
    words repeat, and its length. Passages are equal parts of about PASSAGE_BYTES; an empty text has one."""
    n = max(1, round(len(text) / PASSAGE_BYTES))
    for begin in range(0, n, PASSAGES):
        end = min(n, begin + PASSAGES)
        first, last = begin * len(text) // n, end * len(text) // n
        raw = _SPACED[np.frombuffer(b"  " + text[first:last], np.uint8)]
        grams = (raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:]) * np.uint64(0x9E3779B97F4A7C15)
        passage = np.arange(len(grams)) * (end - begin) // max(1, len(grams))
        places = passage * BUCKETS + (grams >> np.uint64(54)).astype(np.int64)
        counts = np.bincount(places, minlength=(end - begin) * BUCKETS).reshape(-1, BUCKETS)
        total = np.maximum(1, counts.sum(axis=1, keepdims=True))
        different = (counts > 0).sum(axis=1, keepdims=True) / total
        yield np.hstack([np.sqrt(counts / total), different, total / PASSAGE_BYTES]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class PassageModel:
    """Encoder, gated attention and classifier."""

    def __init__(self, share: float = 0.5):
        """share: of good texts, which an untrained model gives every text."""
        draw = np.random.default_rng(0)
        self.weights = {
            "encode": draw.normal(0, 1, (BUCKETS + 2, CODE)), "shift": np.zeros(CODE), "content": draw.normal(0, 0.2, (CODE, GATES)),
            "gate": draw.normal(0, 0.2, (CODE, GATES)), "attend": draw.normal(0, 0.2, GATES), "judge": np.zeros(CODE),
            "bias": np.full(1, np.log(share / (1 - share)))}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["encode"] + self.weights["shift"])

    def attention(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each passage's weight in its text, and the two factors of its gate. first: where texts begin."""
        content, gate = np.tanh(codes @ self.weights["content"]), _sigmoid(codes @ self.weights["gate"])
        raw = (content * gate) @ self.weights["attend"]
        n = np.diff(np.append(first, len(codes)))
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), n))
        return weight / np.repeat(np.add.reduceat(weight, first), n), content, gate

    def score(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        weight = self.attention(codes, first)[0]
        text = np.add.reduceat(weight[:, None] * codes, first, axis=0)
        return _sigmoid((text @ self.weights["judge"] + self.weights["bias"]).astype(float))

    def gradients(self, features: np.ndarray, first: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss of some texts, by all weights."""
        w, codes = self.weights, self.encode(features)
        weight, content, gate = self.attention(codes, first)
        n = np.diff(np.append(first, len(codes)))
        text = np.add.reduceat(weight[:, None] * codes, first, axis=0)
        miss = (_sigmoid(text @ w["judge"] + w["bias"]) - good) / len(good)
        by_text = np.repeat(miss, n)[:, None] * w["judge"]
        by_weight = (by_text * codes).sum(axis=1)
        by_raw = weight * (by_weight - np.repeat(np.add.reduceat(weight * by_weight, first), n))
        by_content = by_raw[:, None] * w["attend"] * gate * (1 - content ** 2)
        by_gate = by_raw[:, None] * w["attend"] * content * gate * (1 - gate)
        by_code = (weight[:, None] * by_text + by_content @ w["content"].T + by_gate @ w["gate"].T) * (1 - codes ** 2)
        return {"encode": features.T @ by_code, "shift": by_code.sum(axis=0), "content": codes.T @ by_content,
                "gate": codes.T @ by_gate, "attend": (content * gate).T @ by_raw, "judge": text.T @ miss,
                "bias": miss.sum(keepdims=True)}


def train(texts: list[bytes], good: np.ndarray) -> PassageModel:
    """A model fitted to labelled texts with Adam; the same texts in the same order give the same model."""
    model = PassageModel((good.sum() + 1) / (len(good) + 2))
    if len(set(good.tolist())) < 2:
        return model
    features = [np.concatenate(list(passage_features(t))) for t in texts]
    draw, steps = np.random.default_rng(1), 0
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    square = {name: np.zeros_like(w) for name, w in model.weights.items()}
    for epoch in range(EPOCHS):
        order = draw.permutation(len(texts))
        for begin in range(0, len(order), TEXTS_PER_STEP):
            part, steps = order[begin:begin + TEXTS_PER_STEP], steps + 1
            first = np.cumsum([0, *(len(features[i]) for i in part[:-1])])
            slopes = model.gradients(np.concatenate([features[i] for i in part]), first, good[part].astype(np.float32))
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope ** 2 - square[name])
                step = mean[name] / (1 - 0.9 ** steps) / (np.sqrt(square[name] / (1 - 0.999 ** steps)) + 1e-8)
                model.weights[name] -= STEP * (1 - epoch / EPOCHS) * (step + DECAY * model.weights[name])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each text is a good one, learned from labelled texts.

    `labels` has rows (id, good). At most MAX_LABELLED of them, drawn by a hash of the id,
    are learned from, those with texts of more than MAX_LABELLED_CHARS characters left out.
    Returns a row for each input row: the id (under its own name) and score, 0 to 1. Only
    texts decide a score.

    Null texts count as empty, and all empty texts score the same. Rows that repeat an id are
    scored each by its own text. An id with labels of both kinds counts as poor; labels with a
    null are ignored. With labels of one kind only, or none, every text gets about the share of
    good ones. Other columns are ignored. An empty table gives an empty result.
    """
    known = labels.toDF("id", "good").where("id is not null and good is not null").groupBy("id").agg(
        F.min("good").alias("good")).orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(known), "id").where(F.length("text") <= MAX_LABELLED_CHARS)

    def fit(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["id"].to_pylist(), table["text"].to_pylist(), table["good"].to_pylist()))[:MAX_LABELLED]
        model = train([text.encode() for _, text, _ in rows], np.array([good for *_, good in rows]))
        return pa.table({"name": list(model.weights), "w": [w.tobytes() for w in model.weights.values()]})

    model = PassageModel()
    for r in sample.withColumn("fit", F.lit(0)).groupBy("fit").applyInArrow(fit, "name string, w binary").collect():
        model.weights[r["name"]] = np.frombuffer(r["w"], np.float32).reshape(model.weights[r["name"]].shape)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, held in text_slices(batch.column(1)):
                codes = [np.concatenate([model.encode(x) for x in passage_features(t)]) for t in held]
                first = np.cumsum([0, *(len(c) for c in codes[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(held)), pa.array(model.score(np.concatenate(codes), first))],
                    names=["id", "score"])

    return texts.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_column)
