"""From raw documents to training sequences.

Five stages, each a function of (spark, docs, tables_dir) that works on what the one
before it kept: quality rules, near-duplicates, repeated passages, source mixing and
packing. All but the last return the columns they were given. Between stages the
documents are written as Parquet and read again, so a stage can be repeated alone.

Documents are told apart by id and text together, so null and repeated ids do no harm.
Null texts count as empty and don't pass the quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.mixing import cycled_weights, mix_sources
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.packing import pack_texts
from loanlens.llm.passages import cut_passages, repeated_passages
from loanlens.llm.quality import quality_rules
from loanlens.llm.queries import quality_labels
from loanlens.storage import stored

KEY, OTHER_KEY, COPIES = "_document_key", "_document_key_2", "_document_copies"
SOURCE_WEIGHTS = [1, 2, 3]


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a 64-bit key, which the operators take as id, and beside it another hash that
    tells documents with equal keys apart."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text")).withColumn(OTHER_KEY, F.xxhash64(F.lit(1), "text", "doc_id"))


def reject_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    good = quality_rules(docs, quality_labels(spark, tables_dir)).where("kept").select(
        F.col("doc_id").alias("good_id"), "text_hash")
    return docs.join(good, docs["doc_id"].eqNullSafe(good["good_id"]) & (F.xxhash64("text") == good["text_hash"]),
                     "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    keyed = _keyed(docs)
    first = near_duplicates(keyed, KEY).where("kept").select(KEY)
    return keyed.join(first.distinct(), KEY, "left_semi").dropDuplicates([KEY, OTHER_KEY]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long passages that another one holds already; those with
    nothing else to say go."""
    keyed = _keyed(docs)
    cut = cut_passages(keyed, repeated_passages(keyed, KEY), KEY)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where("text is null or text <> ''").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    keyed = _keyed(docs)
    copies = mix_sources(keyed, cycled_weights(docs, SOURCE_WEIGHTS), KEY).where("copies > 0").groupBy(KEY).agg(
        F.first("copies").cast("int").alias(COPIES))
    return keyed.join(copies, KEY).select(*docs.columns, F.explode(F.array_repeat(F.lit(1), F.col(COPIES)))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 2048 tokens."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", reject_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the stored documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline", name.replace(" ", "-"))
    return docs
