"""Web archives with a two-level capture index.

``write_archives`` stores pages as WARC records, each compressed on its own, in
files on any file system that Arrow reaches by URI.  A payload is stored once;
other captures of it are revisit records.  ``index_captures`` sorts the captures
by URL key (the host reversed) into compressed blocks with a sparse directory.
``locate`` finds the captures of given URLs: binary search over the parts of the
index and over a part's directory tells which blocks to read.  ``read_records``
then reads just those ranges of the archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize, new_folder

# Payloads of fewer bytes are stored every time.
MIN_REVISIT_BYTES = 0
ARCHIVE_BYTES = 1 << 30
# Captures in a block of the index, and blocks in a part of it.
BLOCK_LINES = 3000
PART_BLOCKS = 1000
# Ranges of an archive that one group of reads covers.
READ_SPAN = 32 << 20

_CAPTURES = "url_key string, page_id long, archive string, offset long, size long"
_RECORDS = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^#]*)"


def url_key(url: Column) -> Column:
    """``com,example)/path?query`` for ``http://example.com/path?query#part``.
    What isn't such a URL is its own key; null has the empty key."""
    host = F.lower(F.regexp_extract(url, _URL, 1))
    path = F.regexp_extract(url, _URL, 2)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.lit("/"), path)))
    return F.coalesce(F.when(host == "", url).otherwise(key), F.lit(""))


def _record(page: dict, date: str) -> bytes:
    """One WARC record; only a response holds its payload."""
    digest = base64.b32encode(page["digest"]).decode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    url = re.sub(r"[\r\n]+", "%0A", page["url"] or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id, url, html``) into
    new files in ``folder``; returns where each capture lies.

    Of equal payloads (null is empty) the one with the smallest ``page_id`` is
    the response that the others refer to; rows that share that id are all
    responses, and so is a page without an id.  ``date`` is the capture time.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    source = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns(
        {"digest": F.unhex(F.sha1("payload")), "bytes": F.octet_length("payload").cast("long"), "url_key": url_key(F.col("url"))})
    # Stored, so that the join can split a digest that very many pages share.
    first = materialize(source.groupBy("digest").agg(F.min("page_id").alias("first_id")), "first-captures")
    stored_elsewhere = (F.col("page_id") != F.col("first_id")) & (F.col("bytes") >= MIN_REVISIT_BYTES)
    captures = source.join(first, "digest").withColumn("refers_to", F.when(stored_elsewhere, F.col("first_id"))).drop("first_id")
    captures = captures.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file, name, offset = None, "", 0
        for batch in batches:
            lines = []
            for i in range(len(batch)):
                if file is None:  # a repeated task writes files of its own, which alone are listed
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                page = batch.slice(i, 1).to_pylist()[0]
                record = _record(page, date)
                file.write(record)
                lines.append((page["url_key"], page["page_id"], name, offset, len(record)))
                offset += len(record)
                if offset >= ARCHIVE_BYTES:
                    file = file.close()
            if lines:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lines), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["url_key", "page_id", "archive", "offset", "size"])
        if file is not None:
            file.close()

    return materialize(captures.mapInArrow(write, _CAPTURES), "captures")


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _read_packed(file: pa.NativeFile, offset: int, size: int) -> pa.Table:
    return pa.ipc.open_file(file.read_at(size, offset)).read_all()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, ``BLOCK_LINES`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= BLOCK_LINES:
            lines = pa.Table.from_batches(held)
            yield lines[:BLOCK_LINES]
            held = lines[BLOCK_LINES:].to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def index_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Writes the index of ``captures`` into new files in ``folder``.  Each file
    is a part of the index: up to ``PART_BLOCKS`` blocks of sorted captures, then
    the directory of their first and last keys.  Returns one row per part: its
    file, first and last key, and the range of its directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        blocks = _blocks(batches)
        for first in blocks:
            part, directory, offset = f"{uuid.uuid4().hex}.idx", [], 0
            with store.open_output_stream(f"{root}/{part}", compression=None) as file:
                for block in chain([first], islice(blocks, PART_BLOCKS - 1)):
                    packed, keys = _packed(block), block.column("url_key")
                    file.write(packed)
                    directory.append({"first_key": keys[0].as_py(), "last_key": keys[-1].as_py(), "offset": offset, "size": len(packed)})
                    offset += len(packed)
                packed = _packed(pa.Table.from_pylist(directory))
                file.write(packed)
            yield pa.RecordBatch.from_pylist([{"part": part, "first_key": directory[0]["first_key"], "last_key": directory[-1]["last_key"], "offset": offset, "size": len(packed)}])

    ordered = captures.repartitionByRange("url_key", "archive", "offset").sortWithinPartitions(F.encode("url_key", "utf-8"), "archive", "offset")
    return materialize(ordered.mapInArrow(write, "part string, first_key string, last_key string, offset long, size long"), "capture-index")


def locate(index: DataFrame, urls: DataFrame, folder: str) -> DataFrame:
    """The captures of every distinct ``url``: URL key, page, archive, range.
    Of the index files in ``folder`` only the directories and blocks that can
    hold one of the URLs are read."""
    spark: SparkSession = index.sparkSession
    # One row for each part of the index, which stands for millions of captures.
    parts = index.toPandas().sort_values(["first_key", "last_key"])
    sent = spark.sparkContext.broadcast({c: parts[c].tolist() for c in parts})

    def among(ranges: dict[str, list], key: str) -> range:
        """A key with very many captures can go on through several ranges."""
        return range(bisect_left(ranges["last_key"], key), bisect_right(ranges["first_key"], key))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, key) for key in batch.column("url_key").to_pylist() for i in among(sent.value, key)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["part", "url_key"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        wanted = ((part, key) for batch in batches for part, key in zip(batch.column("part").to_pylist(), batch.column("url_key").to_pylist()))
        for part, keys in groupby(wanted, itemgetter(0)):
            name, offset, size = (sent.value[c][part] for c in ("part", "offset", "size"))
            with store.open_input_file(f"{root}/{name}") as file:
                directory = _read_packed(file, offset, size).to_pydict()
                in_blocks = ((i, key) for _, key in keys for i in among(directory, key))
                for i, inside in groupby(in_blocks, itemgetter(0)):  # keys come in order, so each block is read once
                    lines = _read_packed(file, directory["offset"][i], directory["size"][i])
                    in_order = lines.column("url_key").to_pylist()
                    found = [n for _, key in inside for n in range(bisect_left(in_order, key), bisect_right(in_order, key))]
                    yield from lines.take(pa.array(found, pa.int64())).combine_chunks().to_batches()

    keys = urls.select(url_key(F.col("url")).alias("url_key")).distinct().mapInArrow(route, "part long, url_key string")
    # The rows are small but stand for much reading, so their number of tasks is fixed.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartitionByRange(tasks, "part", "url_key").sortWithinPartitions("part", F.encode("url_key", "utf-8")).mapInArrow(look_up, _CAPTURES)


def _parsed(record: bytes) -> tuple:
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda uri: None if uri is None or "None" in uri else int(uri[len("<urn:page:") : -1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page(fields["WARC-Record-ID"]), fields["WARC-Type"], digest, size, page(fields.get("WARC-Refers-To")), body if response else None


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places of the archives in ``folder``.  Only a
    response has its ``payload``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            rows = []
            for line in batch.to_pylist():
                if line["archive"] != name:
                    name = line["archive"]
                    file = store.open_input_file(f"{root}/{name}")
                rows.append(_parsed(file.read_at(line["size"], line["offset"])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in _RECORDS.split(", ")])

    span = F.floor(F.col("offset") / READ_SPAN).alias("span")
    # The rows are small but stand for much reading, so their number of tasks is fixed.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = captures.select("archive", "offset", "size", span).repartition(tasks, "archive", "span").sortWithinPartitions("archive", "offset")
    return near.mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the pages of ``folder``, looks every URL up in the index and
    returns what its records say."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = new_folder(spark, "archives")
    index = index_captures(write_archives(pages, archives), archives)
    return read_records(locate(index, pages, archives), archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
