"""The operators applied to the stored tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.archives import find_keys, url_key, write_archives
from loanlens.llm.language import identify_languages
from loanlens.llm.main_text import extract_main_text
from loanlens.llm.mixing import cycled_weights, mix_sources
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.packing import pack_texts
from loanlens.llm.passage_quality import score_quality
from loanlens.llm.passages import repeated_passages
from loanlens.llm.quality import quality_rules
from loanlens.llm.search import ranked_search
from loanlens.llm.token_files import read_token_files, write_token_files
from loanlens.llm.vectors import similar_vectors
from loanlens.llm.whitening import whiten_vectors
from loanlens.storage import new_run_dir


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of near copies, by sets of two-word shingles."""
    return near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=2)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passage of fifty words or more that an earlier document holds as well."""
    return repeated_passages(_read(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix with source weights 1, 2, 3, repeating, takes each document's words."""
    docs = _read(spark, tables_dir, "documents")
    mix = mix_sources(docs, cycled_weights(docs, [1, 2, 3]))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted texts are those labelled good and harmless; poor ones those labelled poor."""
    return _read(spark, tables_dir, "labels").where("quality = 0 or toxic = 0").select(
        "doc_id", (F.col("quality") == 1).alias("trusted"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality counts and verdict."""
    return quality_rules(_read(spark, tables_dir, "documents"), quality_labels(spark, tables_dir))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return pack_texts(_read(spark, tables_dir, "documents")).drop("ids")


def document_tokens_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids to files, and returns what those hold of each document."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(_read(spark, tables_dir, "documents"), folder)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _held_out() -> Column:
    """A fixed quarter of the documents, by id, that nothing is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labels; the rest is held out."""
    docs, held_out = _read(spark, tables_dir, "documents"), _held_out()
    return identify_languages(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding with its links and group at a cosine of 0.9 or more."""
    return similar_vectors(_read(spark, tables_dir, "embeddings"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_read(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives, looks every URL up in their index, and returns what they hold of each page."""
    folder, pages = new_run_dir(spark, "archives"), _read(spark, tables_dir, "pages")
    write_archives(pages, folder)
    # Keys in order, so that neighbours share index blocks.
    keys = pages.select(url_key(F.col("url")).alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    return find_keys(keys, folder, payloads=False).drop("payload")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of three quarters of them."""
    good = _read(spark, tables_dir, "labels").where(~_held_out()).select("doc_id", (F.col("quality") == 1).alias("good"))
    return score_quality(_read(spark, tables_dir, "documents"), good).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranked_search(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's whitened coordinates on the first 32 principal components, a row each."""
    whitened = whiten_vectors(_read(spark, tables_dir, "embeddings"))
    return whitened.select("*", F.posexplode("whitened").alias("place", "coordinate")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("coordinate").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
