"""Substring deduplication: passages that stand in more than one place.

A passage is a run of ``PASSAGE_WORDS`` words.  Each contains an anchor, the
group of ``ANCHOR_WORDS`` words with the smallest hash, and equal passages have
equal anchors (winnowing).  All passages of one anchor form a stretch of text
around it.  The steps:

1. join: keep the anchors that stand in several places;
2. extend: where the whole stretches around two anchors agree, all their
   passages repeat; where they differ, one copy of each stretch is compared
   passage by passage, which finds how far a match goes on either side;
3. repeated passages that touch or overlap make up the longest repeats.

Copies are counted, never paired, so the work grows with the text and not with
the square of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.session import materialize

PASSAGE_WORDS = 35
ANCHOR_WORDS = 8
_REACH = PASSAGE_WORDS - ANCHOR_WORDS + 1  # places where an anchor can stand in a passage, and most passages of an anchor

_STRETCHES = "row_key long, start int, passages int, anchor long, stretch long"
_POSITION_BITS = 28


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many of them lie before each text."""
    data, text_ends = words.text_bytes(texts)
    starts, ends = words.word_spans(data, words.NOT_SPACE)
    return words.word_hashes(data, starts, ends), words.words_before(starts, text_ends)


def _passage_anchors(hashes: np.ndarray) -> np.ndarray:
    """For every run of ``PASSAGE_WORDS`` words, where its anchor stands."""
    at = np.arange(len(hashes) - ANCHOR_WORDS + 1)
    least = words.sequence_hashes(hashes, at, at + ANCHOR_WORDS) >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS) | at.astype(np.uint64)
    width = 1
    while width < _REACH:
        step = min(width, _REACH - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in words.chunks(batches, "text"):
        hashes, before = _hashed(chunk.column("text"))
        if len(hashes) < PASSAGE_WORDS:
            continue
        anchor = _passage_anchors(hashes)
        sizes = np.diff(before)
        text = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.flatnonzero(text[: len(anchor)] == text[PASSAGE_WORDS - 1 :])  # passages within one text
        if not len(whole):
            continue
        anchor, text = anchor[whole], text[whole]
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
        first, count = whole[new], np.diff(np.append(new, len(whole)))
        anchor, text = anchor[new], text[new]
        around = words.sequence_hashes(hashes, first, first + count + PASSAGE_WORDS - 1)
        columns = [
            chunk.column("row_key").take(pa.array(text)), pa.array((first - before[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
            pa.array(words.sequence_hashes(hashes, anchor, anchor + ANCHOR_WORDS).view(np.int64)), pa.array(words.mixed(around + (anchor - first).astype(np.uint64)).view(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _STRETCHES.split(", ")])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the single passages of the ``wanted`` stretches of each text."""
    for chunk in words.chunks(batches, "text"):
        hashes, before = _hashed(chunk.column("text"))
        wanted = chunk.column("wanted")
        stretch, start, count = (np.asarray(wanted.flatten().field(i)) for i in range(3))
        text = np.repeat(np.arange(len(chunk)), np.diff(np.asarray(wanted.offsets)))
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first = np.repeat(before[text] + start, count) + number
        passage = words.sequence_hashes(hashes, first, first + PASSAGE_WORDS).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(passage), pa.array(np.repeat(stretch, count)), pa.array(number.astype(np.int32))], ["passage", "stretch", "number"])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where passages start that also start anywhere else: per ``row_key``, the
    hash of a document's id and text, an array ``repeats`` of ``(start,
    which)``; bit i of ``which`` stands for a passage from word start + i."""
    keyed = _keyed(docs)
    stretches = materialize(keyed.select("row_key", "text").mapInArrow(_stretches, _STRETCHES), "stretches")
    anchors = materialize(stretches.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    shared = materialize(stretches.join(anchors, "anchor", "left_semi"), "shared-stretches")
    kinds = materialize(shared.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "passages")).alias("one")), "stretch-kinds")

    differing = materialize(kinds.groupBy("anchor").count().where("count > 1").select("anchor"), "differing-anchors")
    wanted = kinds.join(differing, "anchor", "left_semi").groupBy(F.col("one.row_key").alias("row_key")).agg(
        F.collect_list(F.struct("stretch", F.col("one.start").alias("start"), F.col("one.passages").alias("passages"))).alias("wanted"))
    passages = materialize(keyed.join(wanted, "row_key").select("text", "wanted").mapInArrow(_passages, "passage long, stretch long, number int"), "passages")
    repeated = materialize(passages.groupBy("passage").count().where("count > 1").select("passage"), "repeated-passages")
    partly = passages.join(repeated, "passage", "left_semi").groupBy("stretch").agg(F.bit_or(F.expr("shiftleft(1L, number)")).alias("some"))

    all_of_it = F.expr("shiftleft(1L, one.passages) - 1")
    which = F.when(F.col("copies") > 1, all_of_it).otherwise(F.col("some"))
    found = materialize(kinds.join(partly, "stretch", "left").select("stretch", which.alias("which")).where("which is not null"), "repeats")
    return shared.join(found, "stretch").groupBy("row_key").agg(F.collect_list(F.struct("start", "which")).alias("repeats"))


def _covered(n_words: int, repeats: list[dict]) -> np.ndarray:
    """Which of a text's words lie in a repeated passage."""
    start = np.array([r["start"] for r in repeats])
    number = np.arange(_REACH)
    first = (start[:, None] + number)[np.array([r["which"] for r in repeats])[:, None] >> number & 1 == 1]
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + PASSAGE_WORDS, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed`` and ``kept``, its
    words outside repeated passages, joined by single spaces.

    Words end at ASCII white space.  Every copy of a repeated passage goes,
    also the first, and copies are judged on the input.  A null or empty text
    has no words and a text of fewer than ``PASSAGE_WORDS`` words is kept.
    Repeated rows are copies of each other; other columns are ignored.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches, "text"):
            rows = []
            for text, repeats in zip(chunk.column("text").to_pylist(), chunk.column("repeats").to_pylist()):
                kept = all_words = (text or "").encode().split()
                if repeats:
                    kept = list(compress(all_words, ~_covered(len(all_words), repeats)))
                rows.append((len(all_words), len(all_words) - len(kept), b" ".join(kept).decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    joined = _keyed(docs).join(repeated_passages(docs), "row_key", "left")
    return joined.select(F.col("doc_id").cast("long"), "text", "repeats").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the documents of ``folder``, as counts and a digest."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
