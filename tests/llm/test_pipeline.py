"""The stages of the corpus pipeline on invented documents with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline as P

STAGES = dict(P.STAGES)


def words(seed, n):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = words(0, 80)
    texts = {i: words(i, 150) for i in range(1, 30)}
    texts |= {30: texts[1], 31: texts[2] + " new", 32: f"{words(32, 60)} {passage}", 33: f"{passage} {words(33, 70)}", 34: passage}
    rows = [(i, t, f"s{i % 3}", 7, "x", "y") for i, t in texts.items()]
    rows += [rows[4], (None, texts[5] + " more words here", None, 7, "x", "y"), (90, None, "s0", 7, "x", "y"), (91, "", "s1", 7, "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, copies string, copy string")


def run(spark, name, docs):
    out = STAGES[name](spark, docs, None)
    assert out.columns == docs.columns or name == "packing"
    return out.collect()


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    ids = [r.doc_id for r in run(spark, "near-duplicates", docs)]
    assert sum(i in (1, 30) for i in ids) == sum(i in (2, 31) for i in ids) == sum(i in (5, None) for i in ids) == 1
    assert {3, 4, 32, 33, 90, 91} <= set(ids) and len(ids) == len(set(ids))


def test_repeated_passages_stay_in_one_document(spark, docs):
    rows = {r.doc_id: r for r in run(spark, "repeated passages", docs.where("doc_id >= 32"))}
    passage = words(0, 80)
    assert sum(passage in (r.text or "") for r in rows.values()) == 1
    assert 34 not in rows and rows[33].text == words(33, 70) and rows[33].n_chars == len(rows[33].text)
    assert run(spark, "repeated passages", docs.drop("n_chars"))


def test_mix_repeats_documents_whole(spark, docs):
    rows = run(spark, "source mixing", docs.where("doc_id < 30"))
    size = {s: sum(len(r.text.split()) for r in rows if r.source == s) for s in ("s0", "s1", "s2")}
    total = sum(size.values())
    assert all(abs(size[s] / total - share) < 0.1 for s, share in zip(size, (1 / 6, 2 / 6, 3 / 6)))
    assert {(r.doc_id, r.text) for r in rows} <= {(r.doc_id, r.text) for r in docs.collect()}


def test_packing_and_quality_take_what_is_left(spark, docs, tmp_path):
    pieces = run(spark, "packing", docs)
    for i in (1, 33, 90, 91):
        mine = [r for r in pieces if r.doc_id == i]
        assert sum(r.length for r in mine) == mine[0].doc_tokens
    spark.createDataFrame([(i, 1, 0) for i in range(1, 20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = STAGES["quality rules"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({90, 91})


@pytest.mark.parametrize("name", ["near-duplicates", "repeated passages", "source mixing", "packing"])
def test_stages_take_empty_tables(spark, docs, name):
    assert run(spark, name, docs.limit(0)) == []
