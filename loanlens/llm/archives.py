"""Web archives (WARC 1.1) with a two-level capture index.

Pages are sorted by a key that starts with the host's labels in reverse, such as
``com,example,www)/path``, and written one gzip member a record. Beside each archive
lies its index: one line a capture, in that order, compressed in blocks of a fixed
number of lines. A sparse directory holds each block's first key and place. A URL
is found by binary search over archives, directory and block, and only its record's
bytes are then read.

The table `parts` (Parquet) lists the archives. Only those count: a task that runs
again writes new files, and what a lost one left is never read.
"""

from __future__ import annotations

import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.shared_files import open_folder

BLOCK_LINES = 256
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "payload binary")
_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def url_key(url: Column) -> Column:
    """The sort key of a URL: reversed host, then port, path and query; the URL itself if
    it names no host, and empty for null."""
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(.*)$"
    host = F.lower(F.regexp_extract(url, pattern, 1))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, pattern, 2))
    return F.regexp_replace(F.coalesce(F.when(host == "", url).otherwise(key), F.lit("")), r"[\r\n\t]", " ")


def _record(page: dict, captured_at: str) -> bytes:
    """One WARC record as a gzip member; a revisit has the HTTP headers only."""
    payload = page["payload"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if page["record_type"] == "revisit" else http + payload
    name = f"urn:page:{page['page_id']}" if page["page_id"] is not None else f"urn:uuid:{uuid.uuid4()}"
    fields = {"WARC-Type": page["record_type"], "WARC-Record-ID": f"<{name}>", "WARC-Date": captured_at,
              "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = page["url"].replace("\r", "%0D").replace("\n", "%0A")
    if page["record_type"] == "revisit":
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _parse(member: bytes) -> dict:
    """A capture from its record's bytes; the payload is checked against its digest."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(name[len("<urn:page:"):-1]) if name.startswith("<urn:page:") else None
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    length = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(length.split(": ")[1]), "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": page(fields.get("WARC-Refers-To", "")), "payload": None if revisit else payload}


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one at a time, so only one payload is held twice."""
    for k in range(len(batch)):
        yield {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", *, min_revisit_bytes: int = 1000,
                   captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each page, and the index, into a new folder that all executors share.

    Of pages with the same payload of `min_revisit_bytes` or more, the one with the
    largest id is a response and the others are revisits of it; all smaller ones are
    responses. Null html is an empty payload. Pages with a null URL come first in the
    index. A page with a null id is a revisit if another page has its payload. Rows that
    repeat an id and its payload have the same type. Other columns are ignored. An empty
    table gives an empty index.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(
        url_key(F.col(url_column)).alias("key"), F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
        payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    # Which payloads have copies is settled without them. Rows that say so then travel to the pages in the one
    # shuffle by key, just ahead of them, so no payload moves twice and copies of one needn't meet.
    narrow = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("key", "page_id", "payload_digest")
    shared = narrow.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where(
        "n > 1 and original is not null").drop("n")
    copies = narrow.distinct().join(shared, "payload_digest").where("not (page_id <=> original)")
    records = rows.withColumn("of_page", F.lit(True)).unionByName(
        copies.withColumn("of_page", F.lit(False)), allowMissingColumns=True).select(
        "key", "page_id", "of_page", "url", "payload_digest", "original", "payload")
    files, root = open_folder(folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, first, last, lines, place, directory = uuid.uuid4().hex, None, None, [], 0, []
        files, root = open_folder(folder)
        archive = index = None

        def close_block() -> None:
            block = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            directory.append(f"{lines[0].split('\t')[0]}\t{index.tell()}\t{len(block)}")
            index.write(block)
            lines.clear()

        original: dict[tuple, int] = {}
        for batch in batches:
            for page in _rows(batch):
                own = page["key"], page["page_id"], page["payload_digest"]
                if not page["of_page"]:
                    original = {k: v for k, v in original.items() if k[:2] == own[:2]} | {own: page["original"]}
                    continue
                page["refers_to"] = original.get(own)
                page["record_type"] = "response" if page["refers_to"] is None else "revisit"
                if archive is None:
                    archive = files.open_output_stream(f"{root}/{name}.warc.gz", compression=None, buffer_size=1 << 20)
                    index = files.open_output_stream(f"{root}/{name}.index.gz", compression=None)
                    first = page["key"]
                record, last = _record(page, captured_at), page["key"]
                archive.write(record)
                lines.append(f"{last}\t{json.dumps({'offset': place, 'length': len(record)})}")
                place += len(record)
                if len(lines) == BLOCK_LINES:
                    close_block()
        if archive is not None:
            if lines:
                close_block()
            archive.close()
            index.close()
            with files.open_output_stream(f"{root}/{name}.directory") as out:
                out.write("\n".join(directory).encode())
            yield pa.RecordBatch.from_pylist([{"first_key": first, "last_key": last, "name": name}])

    records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", "of_page").mapInArrow(
        write, "first_key string, last_key string, name string").write.parquet(f"{folder}/parts")


class _Part:
    """An archive with its sparse directory; index blocks and records are read when asked for."""

    def __init__(self, folder: str, name: str):
        files, root = open_folder(folder)
        self.archive = files.open_input_file(f"{root}/{name}.warc.gz")
        self.index = files.open_input_file(f"{root}/{name}.index.gz")
        with files.open_input_stream(f"{root}/{name}.directory") as source:
            rows = [line.split("\t") for line in source.read().decode().split("\n")]
        self.first_keys, self.places = [r[0].encode() for r in rows], [(int(r[2]), int(r[1])) for r in rows]
        self.latest: tuple[int, tuple] = (-1, ())

    def block(self, k: int) -> tuple[list[bytes], list[dict]]:
        """The keys and entries of an index block. Keys looked up in order find it at hand."""
        if self.latest[0] != k:
            self.latest = k, self._read_block(k)
        return self.latest[1]

    def _read_block(self, k: int) -> tuple[list[bytes], list[dict]]:
        lines = [x.split("\t") for x in gzip.decompress(self.index.read_at(*self.places[k])).decode().split("\n")]
        return [x[0].encode() for x in lines], [json.loads(x[1]) for x in lines]

    def capture(self, entry: dict) -> dict:
        return _parse(self.archive.read_at(entry["length"], entry["offset"]))

    def find(self, key: bytes) -> Iterator[dict]:
        # Equal keys may begin in the block before the first one that starts with the key.
        for k in range(max(0, bisect_left(self.first_keys, key) - 1), bisect_right(self.first_keys, key)):
            keys, entries = self.block(k)
            for entry in entries[bisect_left(keys, key):bisect_right(keys, key)]:
                yield self.capture(entry)


def _batches(captures: Iterator[dict], limit: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for capture in captures:
        rows.append(capture)
        size += 200 + len(capture["payload"] or b"")
        if size > limit:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture of a folder, read through its index: page_id, url, payload_bytes and
    payload_digest (of the full payload), record_type, refers_to and payload (null for revisits)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                part = _Part(folder, name)
                yield from _batches(part.capture(e) for k in range(len(part.places)) for e in part.block(k)[1])

    parts = spark.read.parquet(f"{folder}/parts").select("name")
    return parts.repartition(max(1, parts.count())).mapInArrow(read, CAPTURE)


def find_captures(urls: DataFrame, folder: str, url_column: str = "url") -> DataFrame:
    """The captures of the given URLs, a row for each URL given and capture found. Null URLs find nothing."""
    return find_keys(urls.where(F.col(url_column).isNotNull()).select(url_key(F.col(url_column)).alias("key")), folder)


def find_keys(keys: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The captures with the given URL keys (`url_key`), a row for each key given and capture found. Without
    `payloads` they are read and checked, but not returned."""
    # One row for each archive file.
    parts = sorted((r["first_key"].encode(), r["last_key"].encode(), r["name"]) for r in keys.sparkSession.read.parquet(
        f"{folder}/parts").collect())
    last_keys = [p[1] for p in parts]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, _Part] = {}

        def found(key: bytes) -> Iterator[dict]:
            for first, last, name in parts[bisect_left(last_keys, key):]:
                if first > key:
                    break
                if name not in opened:
                    opened[name] = _Part(folder, name)
                for capture in opened[name].find(key):
                    yield capture if payloads else capture | {"payload": None}

        for batch in batches:
            yield from _batches(c for key in batch.column(0).to_pylist() for c in found(key.encode()))

    return keys.select("key").mapInArrow(find, CAPTURE)
