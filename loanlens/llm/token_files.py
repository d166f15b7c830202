"""Token ids in compact files, in the order of the texts' ids.

Frequent tokens get small numbers: an id is written as its rank by frequency, in
one byte if that is enough and in two otherwise. The lengths stand apart from the
data, as one bit a token, so that NumPy finds all values of a text by running sums
and looks their ids up in one table.

A folder holds data files, a table of ids by rank, and a directory (Parquet) with a
row for each data file. Only files in the directory count: a task that runs again
writes a new file, and what a lost one left is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.shared_files import open_folder
from loanlens.llm.tokens import token_counts, tokenize, vocabulary_path, vocabulary_size
from loanlens.storage import stored

# Before each text: whether it has an id, the id, the number of tokens and of bytes.
HEADER = "<?qqq"
RANKS_FILE = "ids-by-rank.u2"


def encode_ranks(ranks: np.ndarray) -> bytes:
    """Control bits (set: two bytes), padded to whole bytes, then the data bytes."""
    wide = ranks > 255
    pairs = ranks.astype("<u2").view(np.uint8).reshape(-1, 2)
    return np.packbits(wide).tobytes() + pairs[np.column_stack([np.ones(len(wide), bool), wide])].tobytes()


def decode_ids(raw: bytes, n: int, id_of_rank: np.ndarray) -> np.ndarray:
    """The n ids of one text from its bytes."""
    data = np.frombuffer(raw, np.uint8)
    first = (n + 7) // 8
    wide = np.unpackbits(data[:first], count=n).astype(bool)
    at = first + np.arange(n) + np.cumsum(wide) - wide
    ranks = data[at].astype(np.int64)
    ranks[wide] |= data[at[wide] + 1].astype(np.int64) << 8
    return id_of_rank[ranks]


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", *,
                      vocabulary: str | None = None, end_id: int = 2) -> None:
    """Write every text's ids, each text followed by `end_id`, in ascending order of `id_column`.

    `folder` is new and lies in storage that all executors share. `vocabulary` is a
    tokenizers file; without it the one in the folder TOKENIZER_DIR names is used.
    Null and empty texts have the end id only. Texts with a null id come first. Rows
    that repeat an id are written each. Other columns are ignored. An empty table
    gives an empty directory.
    """
    path = vocabulary or vocabulary_path()
    size = vocabulary_size(path)
    tokenized = stored(tokenize(docs, id_column, text_column, path, end_id), "token-files")
    id_of_rank = np.argsort(-token_counts(tokenized, size), kind="stable")
    rank = np.empty(size, np.int64)
    rank[id_of_rank] = np.arange(size)
    files, root = open_folder(folder)
    files.create_dir(root)
    with files.open_output_stream(f"{root}/{RANKS_FILE}") as out:
        out.write(id_of_rank.astype("<u2").tobytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, part, texts, tokens = f"tokens-{uuid.uuid4().hex}.bin", None, None, 0, 0
        files, root = open_folder(folder)
        for batch in batches:
            for part, doc, raw in zip(*(batch.column(k).to_pylist() for k in ("part", "id", "ids"))):
                out = out or files.open_output_stream(f"{root}/{name}", buffer_size=1 << 20)
                ids = np.frombuffer(raw, "<u2")
                coded = encode_ranks(rank[ids])
                out.write(struct.pack(HEADER, doc is not None, doc or 0, len(ids), len(coded)) + coded)
                texts, tokens = texts + 1, tokens + len(ids)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "texts": texts, "tokens": tokens}])

    tokenized.repartitionByRange("id").sortWithinPartitions("id", F.crc32("ids")).select(
        F.spark_partition_id().cast("long").alias("part"), "id", "ids").mapInArrow(
        write, "part long, file string, texts long, tokens long").write.parquet(f"{folder}/directory")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The texts of a folder: rows (id, start, n_tokens, ids), where start counts the ids of
    all texts before and ids are little-endian unsigned 32-bit integers."""
    directory = spark.read.parquet(f"{folder}/directory")
    # One row for each file, so one task can add up their lengths.
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    placed = directory.select("file", before.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        with files.open_input_stream(f"{root}/{RANKS_FILE}") as source:
            id_of_rank = np.frombuffer(source.read(), "<u2").astype("<u4")
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_stream(f"{root}/{name}", buffer_size=1 << 20) as source:
                    rows, held = [], 0
                    while header := source.read(struct.calcsize(HEADER)):
                        known, doc, n, length = struct.unpack(HEADER, header)
                        ids = decode_ids(source.read(length), n, id_of_rank).tobytes()
                        rows.append({"id": doc if known else None, "start": start, "n_tokens": n, "ids": ids})
                        start, held = start + n, held + len(ids)
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    return placed.repartition(max(1, directory.count())).mapInArrow(
        read, "id long, start long, n_tokens long, ids binary")
