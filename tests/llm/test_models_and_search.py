"""Quality model, ranked search and whitening on small rows, against brute force and linear algebra."""

import math
import re
from collections import Counter

import numpy as np

from loanlens.llm import search
from loanlens.llm.passage_quality import BUCKETS, PassageModel, passage_features, score_quality
from loanlens.llm.search import ranked_search
from loanlens.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten_vectors

GOOD = "the river runs from the hills down to the sea and people live by it in small old towns of stone "
POOR = "buy!!! CHEAP!!! now$$$ %%% click### HERE&&& win*** CASH$$$ "


def test_quality_is_learned_from_whole_texts(spark):
    # Invented texts: poor ones hold one poor passage among good ones.
    draw = np.random.default_rng(2)
    shuffled = lambda text, n: " ".join(draw.permutation(text.split() * n))
    texts = [shuffled(GOOD, 20 + i % 9) if i % 2 else shuffled(GOOD, 9) + shuffled(POOR, 9) + shuffled(GOOD, i % 9)
             for i in range(400)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    odd = [(9001, None, "x"), (9002, "", "x"), (None, texts[1], "x"), (1, texts[0], "x"), (9003, GOOD * 30_000, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, bool(i % 2)) for i in range(2, 300)] + [(None, True), (3, None), (9003, True)],
                                   "doc_id long, good boolean")
    out = score_quality(docs, labels).collect()
    assert len(out) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in out)
    scores = {r["doc_id"]: r["score"] for r in out}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)]) > 0.95
    assert scores[9001] == scores[9002] and scores[9003] > 0.5
    assert len({r["score"] for r in out if r["doc_id"] == 1}) == 2
    same = {round(r["score"], 6) for r in score_quality(docs, labels.where("good")).collect()}
    assert len(same) == 1 and same.pop() > 0.9
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_quality_gradients_equal_differences():
    model, draw = PassageModel(0.6), np.random.default_rng(3)
    model.weights = {name: w.astype(float) for name, w in model.weights.items()}
    model.weights["judge"] = draw.normal(size=len(model.weights["judge"]))
    x, first, good = np.concatenate(list(passage_features(GOOD.encode() * 40))), np.array([0, 3]), np.array([1.0, 0.0])

    def loss():
        p = model.score(model.encode(x), first)
        return -(good * np.log(p) + (1 - good) * np.log(1 - p)).mean()

    slopes = model.gradients(x, first, good)
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        w[at] += 1e-5
        above = loss()
        w[at] -= 2e-5
        assert math.isclose((above - loss()) / 2e-5, slopes[name][at], rel_tol=1e-3, abs_tol=1e-9), name
        w[at] += 1e-5


def test_passages_cover_long_texts():
    parts = list(passage_features(b"word " * 300_000))
    assert sum(map(len, parts)) == round(1_500_000 / 512) and all(p.shape[1] == BUCKETS + 2 for p in parts)


def brute_force_search(docs, items, k):
    """Scores of every text for every item, by the definition."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda c: c[0].lower(), text or ""))
    counts = [(i, Counter(split(t))) for i, t in docs if split(t)]
    texts, terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counts:
            length = 50 + 50 * c.total() * texts // terms
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * length)) for t in set(split(text)) if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BUCKET", 64)
    draw = np.random.default_rng(4)
    words = np.array([f"w{k}" for k in range(300)] + ["Élan", "été", "ÉTÉ", "x1"])
    common = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(draw.choice(words, n, p=common / common.sum()))
    docs = [(i, text(int(draw.integers(1, 120)))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(200)] + [(3000, None), (3001, ""), (3002, "... !"), (None, text(30)),
                                                            (3003, text(60_000)), (5, text(9))]
    items = [(i, text(25)) for i in range(30)] + [(100, None), (101, "?"), (102, "W1, w1; É-w9 neverseen"), (103, docs[7][1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items + items[:1]], "item_id long, text string, rank int")
    got = sorted(tuple(r) for r in ranked_search(frame, asked, k=10).collect())
    assert got == brute_force_search(docs, items, 10)
    monkeypatch.setattr(search, "QUERIES", 7)
    assert sorted(tuple(r) for r in ranked_search(frame, asked, k=10).collect()) == got
    assert ranked_search(frame.limit(0), asked).count() == ranked_search(frame, asked.limit(0)).count() == 0


def test_jacobi_finds_all_eigenvalues():
    draw = np.random.default_rng(6)
    a = draw.normal(size=(60, 9)) @ draw.normal(size=(9, 15)) * np.logspace(0, -5, 15)
    scatter = a.T @ a
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    assert columns.shape == (15, 9)
    assert np.allclose(columns @ columns.T, scatter, rtol=1e-12, atol=1e-12)
    assert np.allclose((columns ** 2).sum(axis=0), np.linalg.eigvalsh(scatter)[::-1][:9], rtol=1e-6, atol=1e-13)
    assert orthogonal_columns(pivoted_cholesky(np.zeros((3, 3)))).shape == (3, 0)


def test_whitening_equals_linear_algebra(spark):
    draw = np.random.default_rng(7)
    v = draw.normal(size=(700, 12)) @ draw.normal(size=(12, 12))
    rows = [(i, x.tolist(), "x") for i, x in enumerate(v)] + [(3, v[3].tolist(), "x"), (None, v[4].tolist(), "x")]
    odd = [(9001, None, "x"), (9002, [], "x"), (9003, [1.0, None], "x"), (9004, [float("nan")] * 12, "x"),
           (9005, [float("inf")] * 12, "x"), (9006, [1.0, 2.0], "x"), (9007, [1.0, 2.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(3)
    out = whiten_vectors(frame, components=5).collect()
    assert len(out) == len(rows) + 2
    assert all(r["n"] == 2 and r["whitened"] == [] and r["deviation"] == 0 for r in out if r["vec_id"] in (9006, 9007))
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    far = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]))
    found = {r["vec_id"]: r for r in out}
    for i in range(700):
        assert (found[i]["n"], found[i]["deviation"]) == (len(x), far[i])
        assert np.allclose(np.abs(found[i]["whitened"]), expected[i], atol=1e-9)
    assert np.allclose(found[0]["explained"], (values[::-1] / values.sum())[:5]) and found[0]["identity_error"] < 1e-9
    assert whiten_vectors(frame.limit(0)).count() == 0
