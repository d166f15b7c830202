"""Mixing sources to target weights by systematic sampling.

Each source has a target size, so each of its documents an expected number of
copies. Laid end to end in a fixed order, these make up an interval; a document
is taken once for every whole number, shifted by one random offset for each
source, that its part covers. As the order goes by size, the sizes taken
differ from the target by no more than the largest document. Of a few random
offsets, each source keeps the one that comes nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.storage import stored

OFFSETS = 16


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_copies: float) -> DataFrame:
    """Target sizes for rows (source, source_size, weight), one for each source.

    Sources share the total size by weight. A target stops at `most_copies` times
    its source's size, and the others share the excess by weight until none is
    above. With sources in the order in which they stop, that is a single running
    sum: a source stops if the rest's share would lift it over its limit. The
    table has one row for each source, whatever the number of documents."""
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - most_copies * F.coalesce(
        F.sum("source_size").over(before), F.lit(0))
    share = rest / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    rated = sizes.withColumn("_share", share).withColumn(
        "_full", F.col("_share") * F.col("weight") >= most_copies * F.col("source_size"))
    # The first source that doesn't stop sets the share of all after it.
    level = F.min(F.when(~F.col("_full"), F.struct(F.col("source_size") / F.col("weight"), "source", "_share"))).over(
        everything)["_share"]
    return rated.withColumn("_level", level).select(
        "source", "source_size", F.when(F.col("_full"), most_copies * F.col("source_size")).otherwise(
            F.col("_level") * F.col("weight")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", *, most_copies: int = 3, seed: int = 17) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    `weights` has a row (source, weight) for each source, null included. Returns a
    row for each input row: the id (under its own name), source, size (words),
    source_size, target (its source's) and copies, from 0 to `most_copies`.

    Null and empty texts have size 0. A source without a word has target 0 and no
    copies. Rows that repeat an id are documents of their own. Sources without a
    weight are left out of the mix: null target and no copies. Other columns are
    ignored. An empty table gives an empty result. The same rows and seed give the
    same copies, however Spark splits the work.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                       count_words(F.col(text_column)).alias("size"))
    tie = F.xxhash64("id", F.lit(seed))
    # Equal parts of the whole order, so that a large source is spread over many tasks.
    ranged = rows.repartitionByRange(F.col("source").asc_nulls_last(), F.col("size").desc(), tie, "id")
    ordered = stored(ranged.withColumn("part", F.spark_partition_id()), "mixing")

    parts = ordered.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    by_source = Window.partitionBy("source")
    earlier = parts.select("source", "part", F.sum("n").over(by_source.orderBy("part")) - F.col("n"))
    sizes = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    targets = source_targets(
        sizes.join(named, sizes["source"].eqNullSafe(named["_source"])).drop("_source"), float(most_copies))

    facts = earlier.toDF("_source", "_part", "before").join(
        targets.withColumnRenamed("source", "_name"), F.col("_source").eqNullSafe(F.col("_name")), "left").drop("_name")
    place = F.row_number().over(
        Window.partitionBy("source", "part").orderBy(F.col("size").desc(), tie, "id")) - F.lit(1)
    placed = stored(ordered.withColumn("place", place).join(
        facts, ordered["source"].eqNullSafe(F.col("_source")) & (ordered["part"] == F.col("_part"))).select(
        "id", "source", "size", "source_size", "target", (F.col("before") + F.col("place")).alias("place")), "mixing")

    def copies(draw: Column) -> Column:
        offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), draw, F.lit(seed)),
                        F.lit(1 << 30)) / F.lit(float(1 << 30))
        expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        taken = F.floor(offset + expected * (F.col("place") + 1)) - F.floor(offset + expected * F.col("place"))
        return F.least(F.coalesce(taken, F.lit(0)), F.lit(most_copies)).cast("long")

    missed = F.array(*(F.struct(F.abs(F.sum(copies(F.lit(k)) * F.col("size")) - F.first("target")).alias("by"),
                                F.lit(k).alias("draw")) for k in range(OFFSETS)))
    best = placed.groupBy("source").agg(F.array_min(missed)["draw"].alias("draw")).withColumnRenamed("source", "_source")
    return placed.join(best, placed["source"].eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target", copies(F.col("draw")).alias("copies"))


def cycled_weights(docs: DataFrame, weights: list[int], source_column: str = "source") -> DataFrame:
    """Weights (source, weight) that repeat over the sources in code point order, null last."""
    sources = docs.select(F.col(source_column).cast("string").alias("source")).distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1)).alias("weight"))
