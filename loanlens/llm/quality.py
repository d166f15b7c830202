"""Quality rules: simple counts, then a hashed n-gram likelihood ratio.

Two multinomials over hashed n-grams are counted: one of trusted texts, one of
the whole corpus. A text's score is the mean logarithm of the ratio of the two
over its n-grams, so its length does not matter. Texts that score below a
threshold, fixed on labelled texts, are rejected. Every text counts in the corpus
multinomial, so the words of poor texts weigh against them even where no label
covers such texts.

All of it is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.running import running_sums
from loanlens.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
BUCKETS = 1 << 14
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A window's place in its text takes this many bits, its hash the others.
PLACE_BITS = 28


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space, as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def _joined(left: str, right: str, skip: int) -> Column:
    """Hashes of each entry of `left` with the entry of `right` that is `skip` places on."""
    n = F.greatest(F.size(right) - skip, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), n), F.slice(right, F.lit(skip + 1), n), lambda a, b: F.xxhash64(a, b))


def with_ngrams(texts: DataFrame) -> DataFrame:
    """Adds hashed words and word pairs (words, pairs) of column `text`, and
    word_chars, the code points in words."""
    return texts.withColumn("tokens", words_of(F.col("text"))).withColumn(
        "words", F.transform("tokens", lambda w: F.xxhash64(w))).withColumn(
        "word_chars", F.length(F.array_join("tokens", "")).cast("long")).drop("tokens").withColumn(
        "pairs", _joined("words", "words", 1))


def _with_repeats(texts: DataFrame) -> DataFrame:
    """Adds n_repeat_words: the words in three-word windows found twice or more.

    Only texts with a repeated window are looked at closer. Their windows are
    sorted as numbers that hold the window's hash above its place, neighbours are
    compared by their full hashes, and the places found are laid over the words."""
    place = lambda number: number.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    window = lambda number: F.get("windows", place(number).cast("int"))
    # Places of both windows where neighbours are equal, else nothing.
    equal = F.flatten(F.zip_with(
        F.slice("numbers", F.lit(1), F.greatest(F.size("numbers") - 1, F.lit(0))),
        F.slice("numbers", F.lit(2), F.greatest(F.size("numbers") - 1, F.lit(0))),
        lambda a, b: F.when(
            (F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)) & (window(a) == window(b)),
            F.array(place(a), place(b))).otherwise(F.array().cast("array<bigint>"))))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda done, p: F.struct((done["n"] + F.least(p - done["last"], F.lit(3))).alias("n"), p.alias("last")),
        lambda done: done["n"])
    numbered = F.transform("windows", lambda g, i: F.shiftleft(g, PLACE_BITS).bitwiseOR(i.cast("long")))
    return texts.withColumn("windows", _joined("pairs", "words", 2)).withColumn(
        "numbers", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(numbered))).withColumn(
        "places", F.when(F.col("numbers").isNotNull(), F.sort_array(F.array_distinct(equal)))).withColumn(
        "n_repeat_words", F.when(F.col("places").isNull(), F.lit(0)).otherwise(covered).cast("long")).drop(
        "windows", "numbers", "places")


def text_counts(texts: DataFrame) -> DataFrame:
    """Adds the base counts of column `text` to rows from `with_ngrams`, and base_failed."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _with_repeats(texts).withColumn("n_words", F.size("words").cast("long")).withColumn(
        "n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long")).withColumn("lines", lines).withColumn(
        "n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def with_trust(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """Adds trusted: whether the list `trusted`, which has a column id, holds a text's id.

    For a long list, Spark shuffles the texts to join them. So 64 neighbouring whole-number ids
    share a row of the list, a bit each, and a list of millions is still short enough to broadcast."""
    numbers = all(frame.schema["id"].dataType.typeName() in ("byte", "short", "integer", "long") for frame in (texts, trusted))
    group = F.shiftright("id", 6) if numbers else F.col("id")
    place = F.col("id").bitwiseAND(F.lit(63)).cast("int") if numbers else F.lit(0)
    bits = stored(trusted.groupBy(group.alias("group")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits")), "quality")
    return texts.withColumn("group", group).join(bits, "group", "left").withColumn(
        "trusted", F.coalesce(F.bit_get("bits", place) == 1, F.lit(False))).drop("group", "bits")


def ngram_weights(texts: DataFrame) -> list[float]:
    """The log-likelihood ratio of every n-gram bucket: trusted texts against all.

    `texts` has columns text and trusted. A bucket's trusted share is drawn towards
    its corpus share by as many pseudo-counts as there are buckets, so a bucket that
    trusted texts say little about weighs little."""
    grams = with_ngrams(texts).select("trusted", F.explode(F.concat("words", "pairs")).alias("gram"))
    counts = grams.groupBy(F.pmod("gram", F.lit(BUCKETS)).cast("int").alias("bucket")).agg(
        F.count("*").alias("n"), F.count_if("trusted").alias("n_trusted")).collect()
    total, total_trusted = sum(r["n"] for r in counts), sum(r["n_trusted"] for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts:
        share = r["n"] / total
        weights[r["bucket"]] = round(log((r["n_trusted"] + BUCKETS * share) / (total_trusted + BUCKETS) / share), 5)
    return weights


def ngram_score(weights: list[float]) -> Column:
    """The mean weight of a text's n-grams; 0 for a text without any."""
    # One constant for the planner, rather than an expression for each weight.
    table = F.split(F.lit(" ".join(map(str, weights))), " ").cast("array<double>")
    total = lambda grams: F.aggregate(
        grams, F.lit(0.0), lambda s, g: s + F.get(table, F.pmod(g, F.lit(BUCKETS)).cast("int")))
    n = F.size("words") + F.size("pairs")
    return F.when(n > 0, (total("words") + total("pairs")) / n).otherwise(0.0)


def _threshold(scored: DataFrame) -> float:
    """The middle of the widest gap between scores that splits trusted from poor texts
    with the smallest mean error of both groups; minus infinity if a group is empty.
    `scored` has columns score and trusted."""
    levels = stored(scored.groupBy("score").agg(
        F.count_if("trusted").alias("good"), F.count_if(~F.col("trusted")).alias("poor")), "quality")
    good, poor = levels.agg(F.sum("good"), F.sum("poor")).first()
    if not good or not poor:
        return float("-inf")
    cuts = running_sums(levels, ["score"], ["good", "poor"], ahead=["score"]).where("next_score is not null")
    error = (F.col("before_good") + F.col("good")) / good + (poor - F.col("before_poor") - F.col("poor")) / poor
    best = cuts.agg(F.min(F.struct(error.alias("error"), (F.col("score") - F.col("next_score")).alias("gap"),
                                   ((F.col("score") + F.col("next_score")) / 2).alias("middle")))).first()[0]
    return best["middle"] if best else 0.0


def quality_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, score and verdict for each text.

    `labels` has rows (id, trusted): texts known to be good or poor. Returns a row for each input row: the id (under its own name), n_words, word_chars (code points
    in words), n_symbols (matches of SYMBOLS), n_dup_lines (lines with a word that equal
    an earlier one), n_repeat_words (words in three-word windows found twice or more),
    base_failed (too few words or too many repeated ones), kept (not base_failed, and a
    score at or above the threshold), score, and text_hash (xxhash64 of the text, which
    tells rows with the same id apart).

    Null and empty texts have counts of 0 and fail. Rows that repeat an id are judged
    each by its own text. An id with labels of both kinds counts as poor; labels with
    a null are ignored. Without labels of both kinds only the base rules decide. Other
    columns are ignored. An empty table gives an empty result.
    """
    known = labels.toDF("id", "trusted").where("id is not null and trusted is not null").groupBy("id").agg(
        F.min("trusted").alias("trusted"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # One half of the labelled texts gives the trusted counts; the other, new to them
    # like any other text, sets the threshold.
    counted = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0
    score = ngram_score(ngram_weights(with_trust(texts, known.where("trusted").where(counted))))
    judged = stored(text_counts(with_ngrams(texts)).select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        score.alias("score"), F.xxhash64("text").alias("text_hash")), "quality")
    threshold = _threshold(judged.where("not base_failed").join(known.where(~counted), "id").select("score", "trusted"))
    return judged.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept"), "score", "text_hash")
