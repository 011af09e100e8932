"""Benchmark decontamination: finds benchmark passages in training documents.

Documents are indexed once, in shards of about a million words (``fm_index``),
and the index is stored.  Benchmark items are cut into phrases of ten words,
which every shard looks up by backward search.  Overlapping occurrences are
merged into the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.llm import words
from tillroll.llm.fm_index import FmIndex, build
from tillroll.session import materialize

PHRASE_WORDS = 10
SHARD_WORDS = 1 << 20
# Phrases and their items sent to the tasks at once (88 bytes each at most); more are sent in turns.
PHRASES_AT_ONCE = 200_000

_PARTS = ["vocabulary", "starts", "first_rows", "planes", "stored", "positions"]
_INDEX = "shard string, doc_ids array<long>, text_keys array<long>, " + ", ".join(f"{p} binary" for p in _PARTS)
_FOUND = "shard string, doc_no int, doc_id long, text_key long, n_words long, items array<long>, spans array<struct<start:int,end:int>>"


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and the number of words of each text."""
    data, text_ends = words.text_bytes(texts)
    starts, ends = words.word_spans(data, words.ALPHANUMERIC)
    return words.word_hashes(words.LOWER[data], starts, ends), np.diff(words.words_before(starts, text_ends))


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, sizes, ids, keys, made = [], [], [], [], 0

    def shard() -> pa.RecordBatch:
        parts = build(np.concatenate(hashes), np.concatenate(sizes))
        row = {"shard": f"{TaskContext.get().partitionId()}-{made}", "doc_ids": pa.concat_arrays(ids).to_pylist(), "text_keys": pa.concat_arrays(keys).to_pylist()}
        return pa.RecordBatch.from_pylist([row | parts], schema=pa.schema(
            [("shard", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("text_keys", pa.list_(pa.int64())), *((p, pa.binary()) for p in _PARTS)]))

    for chunk in words.chunks(batches, "text"):
        h, n = _hashed_words(chunk.column("text"))
        for column, value in ((hashes, h), (sizes, n), (ids, chunk.column("doc_id")), (keys, chunk.column("text_key"))):
            column.append(value)
        if sum(map(len, hashes)) >= SHARD_WORDS:
            yield shard()
            hashes, sizes, ids, keys, made = [], [], [], [], made + 1
    if sizes:
        yield shard()


def index_documents(docs: DataFrame) -> DataFrame:
    """Stored FM-indexes of all documents, one row per shard."""
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return materialize(keyed.mapInArrow(_index_shards, _INDEX), "fm-index")


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of ``PHRASE_WORDS`` words of an item, or all of a shorter one."""
    for chunk in words.chunks(batches, "text"):
        hashes, sizes = _hashed_words(chunk.column("text"))
        rows, first = [], 0
        for item, size in zip(chunk.column("item_id").to_pylist(), sizes):
            width = min(size, PHRASE_WORDS)
            rows += [(item, hashes[first + i : first + i + width].tobytes()) for i in range(size - width + 1) if size]
            first += size
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["item_id", "words"])


def _blocks(phrases: DataFrame) -> Iterator[tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct phrases in blocks of bounded size: the sets of items that share
    phrases, and for each phrase its set, padded word hashes and length."""
    sets: dict[tuple[int, ...], int] = {}
    block, size = [], 0

    def packed():
        lengths = np.array([len(w) // 8 for _, w in block], np.int64)
        padded = b"".join(bytes(w).ljust(8 * PHRASE_WORDS, b"\0") for _, w in block)
        return list(sets), np.array([s for s, _ in block], np.int64), np.frombuffer(padded, np.uint64).reshape(-1, PHRASE_WORDS), lengths

    for row in phrases.groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("items")).toLocalIterator():
        items = tuple(row["items"])
        block.append((sets.setdefault(items, len(sets)), row["words"]))
        size += max(1, len(items))
        if size >= PHRASES_AT_ONCE:
            yield packed()
            sets, block, size = {}, [], 0
    yield packed()


def _search_shard(shard: dict, item_sets: list[tuple[int, ...]], set_of: np.ndarray, phrases: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
    index = FmIndex(shard)
    n_docs = len(shard["doc_ids"])
    which, position = index.search(phrases, lengths)
    change = np.zeros(index.size + 1, np.int64)
    np.add.at(change, position, 1)
    np.add.at(change, position + lengths[which], -1)
    hit = np.concatenate([[False], np.cumsum(change) > 0])
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    spans: list[list[dict]] = [[] for _ in range(n_docs)]
    found: list[set] = [set() for _ in range(n_docs)]
    text_of = lambda at: np.searchsorted(index.starts, at, "right") - 1
    for doc, start, end in zip(text_of(edges[::2]).tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        first = int(index.starts[doc])
        spans[doc].append({"start": start - first, "end": end - first})
    for pair in np.unique(text_of(position) * len(item_sets) + set_of[which]).tolist():
        doc, items = divmod(pair, len(item_sets))
        found[doc].update(item_sets[items])
    return pd.DataFrame({
        "shard": shard["shard"], "doc_no": np.arange(n_docs, dtype=np.int32), "doc_id": pd.array(shard["doc_ids"], "Int64"), "text_key": shard["text_keys"],
        "n_words": np.diff(index.starts) - 1, "items": [sorted(f) for f in found], "spans": spans,
    })


def find_passages(index: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per indexed document: ``doc_id``, ``text_key`` (hash of its text),
    ``n_words``, the benchmark ``items`` with a phrase in it, and the merged
    ``spans`` of words that such phrases cover (end exclusive).

    Words are letters and digits, A-Z in lower case.  A null or empty text has
    no words, an item without words is never found, and one without an id
    covers words but isn't listed.  Repeated documents each get their row;
    other columns of either table are ignored.
    """
    spark: SparkSession = index.sparkSession
    phrases = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_phrases, "item_id long, words binary")
    found = None
    for block in _blocks(phrases):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("shard", pa.string()), ("doc_no", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
            for batch in batches:
                for i in range(len(batch)):
                    yield pa.RecordBatch.from_pandas(_search_shard(batch.slice(i, 1).to_pylist()[0], *sent.value), schema, preserve_index=False)

        part = index.mapInArrow(search, _FOUND)
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("shard", "doc_no").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_key").alias("text_key"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    return merged.withColumn("spans", F.aggregate("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)"), _joined)).drop("shard", "doc_no")


def _joined(spans, span):
    """``spans`` with ``span`` added, which starts no earlier than they do."""
    last = F.try_element_at(spans, F.lit(-1))
    longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    kept = F.slice(spans, F.lit(1), F.greatest(F.size(spans) - 1, F.lit(0)))
    return F.when(span["start"] <= last["end"], F.concat(kept, F.array(longer))).otherwise(F.concat(spans, F.array(span)))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str, found) -> str:
        data, _ = words.text_bytes(pa.array([text]))
        starts, ends = words.word_spans(data, words.ALPHANUMERIC)
        kept, at, whole = [], 0, data.tobytes()
        for span in found:
            kept.append(whole[at : starts[span["start"]]])
            at = ends[span["end"] - 1]
        return b"".join([*kept, whole[at:]]).decode()

    return pd.Series([None if s is None else cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark passages cut out of their texts; documents
    of which no word is left go.  Clean documents are returned unchanged."""
    found = find_passages(index_documents(docs), benchmark).where(F.size("spans") > 0)
    left = F.col("n_words") > F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    cuts = found.groupBy(F.col("text_key").alias("_text_key")).agg(F.first("spans").alias("_spans"), F.first(left).alias("_left"))
    # Merged at every size: the contaminated texts grow with the input.
    joined = docs.join(cuts.hint("merge"), F.xxhash64(docs["text"]) == F.col("_text_key"), "left").where(F.coalesce("_left", F.lit(True)))
    cut = _without(F.when(F.col("_spans").isNotNull(), F.col("text")), F.col("_spans"))
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)).select(docs.columns)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: its words, how many of them stand in
    benchmark passages, and which benchmark items those come from."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return find_passages(index_documents(documents), benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
