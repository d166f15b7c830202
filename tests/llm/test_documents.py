"""Document operators on small rows, against brute force, exact round trips and held-out labels."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.language import identify_languages
from loanlens.llm.mixing import cycled_weights, mix_sources
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.packing import pack_texts
from loanlens.llm.passages import cut_passages, repeated_passages, shared_passages
from loanlens.llm.quality import quality_rules, with_trust
from loanlens.llm.token_files import decode_ids, encode_ranks, read_token_files, write_token_files
from loanlens.llm.tokens import vocabulary_path
from loanlens.llm.words import hash_words

SCHEMA = "doc_id long, text string, lang string, source string, id string, ids int"


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def changed(text, places):
    return [f"new{i}" if i in places else w for i, w in enumerate(text)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: exact and near copies, a shared passage, and odd rows."""
    a, b, passage = words(1, 300), words(2, 300), words(3, 80)
    rows = {1: a, 2: a, 3: changed(a, {10, 200}), 4: b, 5: changed(b, set(range(0, 300, 4))),
            6: words(4, 100) + passage + words(5, 60), 7: words(6, 40) + changed(passage, {30, 55}) + words(7, 90),
            8: ["one"], 9: ["One"], 10: ["two", "words"], 11: words(8, 9000)}
    out = {k: " ".join(v) for k, v in rows.items()}
    return out | {12: None, 13: "", 14: " \n\t ", 15: "café <|endoftext|> İ ΑΣ x\u001cy é 1234 don't"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, "en", "src", "extra", 1) for k, v in texts.items()]
    rows += [(1, texts[1], None, None, None, None), (None, texts[4], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, size):
    sets = {k: shingle_set(v, size) for k, v in texts.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    rows = near_duplicates(docs, shingle_words=size).collect()
    assert len(rows) == docs.count()
    for r in rows:
        k = 4 if r["doc_id"] is None else r["doc_id"]
        assert (r["n_shingles"], r["component_id"]) == (len(sets[k]), group[k])
        assert r["kept"] == (r["doc_id"] == group[k])


def test_near_duplicates_in_a_large_group_below_the_threshold(spark):
    # Invented versions of one text, most of them too far apart; a few have a twin.
    base, draw, size = words(20, 300), random.Random(21), 5
    rows = {i: [f"v{i}.{k}" if k in places else w for k, w in enumerate(base)]
            for i in range(400) for places in [set(draw.sample(range(300), 5))]}
    rows |= {1000 + i: changed(rows[i], {150}) for i in range(0, 400, 50)}
    sets = {k: shingle_set(" ".join(v), size) for k, v in rows.items()}
    group = {k: k for k in sets}
    links = [(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in range(20):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, shingle_words=size).collect()}
    assert len(links) >= 8 and found == group


def test_passages_are_found_and_cut_once(docs, texts):
    found = repeated_passages(docs)
    pairs = {(r["doc_id"], r["first_id"]): r for r in found.collect()}
    assert {(2, 1), (3, 1), (7, 6)} <= set(pairs) and not {8, 9, 10, 11, 12, 13, 14} & {k for k, _ in pairs}
    row = pairs[7, 6]
    assert texts[7][row["begin_char"]:row["end_char"]].split() == changed(words(3, 80), {30, 55})
    assert texts[6][row["first_begin_char"]:row["first_end_char"]].split() == words(3, 80)
    left = {r["doc_id"]: r["text"] for r in cut_passages(docs.where("doc_id > 5"), found).collect()}
    assert left[7].split() == words(6, 40) + words(7, 90)
    assert all(left[k] == texts[k] for k in (6, 8, 11, 12, 13, 15))


def test_passages_whose_seeds_lead_elsewhere(spark):
    # Invented texts: halves of a passage come first, and one word is repeated many times.
    passage = words(30, 54)
    rows = {1: words(31, 60) + passage[:27], 2: passage[27:] + words(32, 60), 3: words(33, 40) + passage + words(34, 40),
            4: words(35, 70) + passage + words(36, 20), 5: words(37, 30) + ["same"] * 90, 6: ["same"] * 80 + words(38, 30)}
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], "doc_id long, text string")
    found = {(r["doc_id"], r["first_id"]): r["n_words"] for r in repeated_passages(docs).collect()}
    assert found == {(4, 3): 54, (6, 5): 80}


def test_passages_apart_and_repeated_ones():
    # Invented texts: two passages with different words between them, and one passage twice.
    hashed = lambda *parts: hash_words([" ".join(sum(parts, [])).encode()])[0]
    one, two = words(40, 60), words(41, 60)
    spans = lambda a, b: sorted(p[:4] for p in shared_passages(a, b, 50, 0.8))
    assert spans(hashed(one, words(42, 60), two), hashed(one, words(43, 60), two)) == [(0, 60, 0, 60), (120, 180, 120, 180)]
    assert spans(hashed(one, words(44, 30), one), hashed(words(45, 9), one)) == [(0, 60, 9, 69), (90, 150, 9, 69)]
    moved = one[:27] + words(46, 6) + one[27:54]
    assert spans(hashed(moved), hashed(one[:54])) == [(0, 60, 0, 54)]


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), None, ["a", "b", "b", None][i % 4], "x", 0) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (None, None, None, "empty", None, None)], SCHEMA)
    mix = mix_sources(docs, cycled_weights(docs, [1, 2, 3]))
    out = mix.collect()
    assert len(out) == 2001 and all(0 <= r["copies"] <= 3 for r in out)
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(docs.repartition(7), cycled_weights(docs, [1, 2, 3])).collect()))
    for source in ("a", "b", None, "empty"):
        own = [r for r in out if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 40
    assert abs(sum({r["source"]: r["target"] for r in out}.values()) - sum(r["size"] for r in out)) < 1e-6


def expected_ids(texts, end):
    encode = Tokenizer.from_file(vocabulary_path()).encode
    return {k: np.array([*encode(v or "", add_special_tokens=False).ids, end], "<u4") for k, v in texts.items()}


def test_packing_places_every_token_once(docs, texts):
    ids, pieces, sequences = expected_ids(texts, 1), {}, {}
    for r in pack_texts(docs.where("doc_id is not null and source is not null")).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    assert set(pieces) == set(ids)
    for k, rows in pieces.items():
        at = 0
        for r in sorted(rows, key=lambda r: r["start"]):
            part = ids[k][at:at + r["length"]]
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part.tobytes()), len(ids[k]))
            at += r["length"]
        assert at == len(ids[k])
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    write_token_files(docs.where("source is not null"), f"{tmp_path}/tokens")
    at, rows = 0, read_token_files(spark, f"{tmp_path}/tokens").collect()
    for (k, ids), r in zip(sorted(expected_ids(texts, 2).items()), sorted(rows, key=lambda r: r["start"]), strict=True):
        assert (r["id"], r["start"], bytes(r["ids"])) == (k, at, ids.tobytes())
        at += len(ids)


def test_rank_coding_round_trip():
    for n in (0, 1, 7, 8, 9, 1000):
        ranks = np.random.default_rng(n).integers(0, 600, n)
        assert (decode_ids(encode_ranks(ranks), n, np.arange(600)) == ranks).all()


def test_quality_counts_and_verdict(spark):
    # Made-up texts: plain ones, ones full of stray symbols, and repetitive ones.
    good = {i: " ".join(f"plain{random.Random(i * 99 + k).randrange(300)}" for k in range(80)) for i in range(60)}
    poor = {100 + i: good[i].replace(" ", "### ") for i in range(20)}
    odd = {200: "same old words " * 40, 201: None, 202: "a b\na b\n\nc"}
    rows = [(k, v, None, None, None, None) for k, v in (good | poor | odd).items()]
    labels = spark.createDataFrame([(k, k < 100) for k in (good | poor) if k % 10 != 7], "doc_id long, trusted boolean")
    out = {r["doc_id"]: r for r in quality_rules(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert all(out[k]["kept"] for k in good) and not any(out[k]["kept"] for k in poor | odd)
    assert out[200]["n_repeat_words"] == 120 and out[201]["n_words"] == 0
    assert (out[202]["n_words"], out[202]["word_chars"], out[202]["n_dup_lines"]) == (5, 5, 1)
    assert out[100]["n_symbols"] == 3 * 79


def test_every_quality_label_counts(spark):
    # Made-up words. The last text by the hash of its id is the only trusted one with words of its own.
    ids = spark.range(21_000).where(F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0).orderBy(F.xxhash64("id").desc())
    last = ids.first()["id"]
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == last, "own words here").otherwise(
        F.concat(F.lit("word "), F.col("id") % 7)).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == last % 2).alias("trusted"))
    score = lambda known: quality_rules(docs, known).where(F.col("doc_id") == last).first()["score"]
    assert score(labels) > score(labels.where(F.col("doc_id") != last))


def test_long_lists_of_trusted_ids_leave_texts_in_place(spark):
    ids = [None, -2 ** 63, -65, -64, -1, 0, 63, 64, 2 ** 63 - 1]
    texts = spark.createDataFrame([(i, "text") for i in [*ids, 63]], "id long, text string").unionAll(
        spark.range(100_000, 200_000).select("id", F.lit("text")))
    trusted = spark.createDataFrame([(i,) for i in ids[1::2]], "id long").unionAll(spark.range(100_000, 200_000, 2))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        marked = with_trust(texts, trusted)
        found = marked.where("id is null or not id between 100000 and 199999").collect()
        plan = marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted((r["id"], r["trusted"]) for r in found if r["id"] is not None) == sorted(
        [(i, i in ids[1::2]) for i in [*ids[1:], 63]])
    assert [r["trusted"] for r in found if r["id"] is None] == [False]
    assert marked.where("id between 100000 and 199999 and trusted = (id % 2 = 0)").count() == 100_000
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    names = [r["trusted"] for r in with_trust(texts.withColumn("id", F.concat(F.lit("n"), "id")).where("id < 'n1'"),
                                              spark.createDataFrame([("n0",)], "id string")).orderBy("id").collect()]
    assert names.count(True) == 1


def test_languages_of_texts_held_out(spark):
    sentences = {"en": "the cat and the dog went to the river with their friends this morning",
                 "de": "der hund und die katze gingen heute morgen mit ihren freunden zum fluss",
                 "fr": "le chien et le chat sont allés à la rivière avec leurs amis ce matin"}
    rows = [(i, " ".join(random.Random(i).sample(s.split(), 9)), lang, None, None, None)
            for lang, s in sentences.items() for i in range(40)]
    rows += [(90, None, "en", None, None, None), (91, "123 !!", "en", None, None, None)]
    out = identify_languages(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 30)
    got = [(r["doc_id"], r["lang_pred"], r["score"]) for r in out.collect()]
    assert [g[1] for g in got if g[0] >= 90] == ["und", "und"] and all(0 <= g[2] <= 1 for g in got)
    for lang in sentences:
        assert sum(g[1] == lang for g in got) == 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, trusted boolean")
    for out in (near_duplicates(none), repeated_passages(none), mix_sources(none, cycled_weights(none, [1])),
                pack_texts(none), quality_rules(none, labels), identify_languages(none, F.lit(True))):
        assert out.count() == 0
