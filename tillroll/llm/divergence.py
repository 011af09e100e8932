"""How far the sources of each language differ in their use of words.

A language keeps the terms of at least ``LEAST_DOCUMENTS`` of its documents.  A
source, or the whole language, uses a kept term with a probability in billionths,
which has five occurrences added so that rare terms don't stand out.  Two sources
differ by the sum of the differences over all kept terms.

The sums are taken over run-length columns: the vocabulary is put in an order in
which equal counts lie together, a source's column is a list of runs, and for a
pair of sources every stretch between two run boundaries counts as the difference
there times its length.  Terms that every source uses equally often are one entry
with a length from the start.  Each block of the vocabulary is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.session import materialize

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
UNIT = 1_000_000_000
ADDED = 5
# Counts, other than 0, of the vocabulary that one task compares.
COUNTS_PER_BLOCK = 100_000
# Sources whose counts order the vocabulary.
ORDERED_BY = 8

_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and the documents that have it, per language and
    source.  The empty term counts the documents themselves."""
    for chunk in words.chunks(batches, "text"):
        data, text_ends = words.text_bytes(chunk.column("text"))
        starts, ends = words.word_spans(data, words.LETTERS)
        before = words.words_before(starts, text_ends)
        letters = words.LOWER[data[words.LETTERS[data]]]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        each = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).dictionary_encode()
        size = max(1, len(each.dictionary))
        document = np.repeat(np.arange(len(chunk)), np.diff(before))
        in_document, n = np.unique(document * size + np.asarray(each.indices), return_counts=True)
        pairs = pa.StructArray.from_arrays([chunk.column("lang"), chunk.column("source")], ["lang", "source"])
        lang, source = (pc.dictionary_encode(pairs.field(i)) for i in range(2))
        group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
        rows = [(group[in_document // size] * size + in_document % size, n, False), (group * size, np.zeros(len(group), np.int64), True)]
        for keys, n, whole in rows:
            key, at = np.unique(keys, return_inverse=True)
            total, docs = np.zeros(len(key), np.int64), np.bincount(at, minlength=len(key))
            np.add.at(total, at, n)
            of = key // size
            term = pa.array([""] * len(key), pa.string()) if whole else each.dictionary.take(pa.array(key % size)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(of // len(source.dictionary))), source.dictionary.take(pa.array(of % len(source.dictionary))),
                term, pa.array(total), pa.array(docs)], [c.split()[0] for c in _COUNTS.split(", ")])


def _share(n: Column, total: str, kept: str) -> Column:
    """The probability of a term with ``n`` occurrences, exactly."""
    exact = lambda c: c.cast("decimal(28,0)")
    whole = (exact(F.col(total)) + F.lit(ADDED) * exact(F.col(kept))).cast("decimal(28,0)")
    scaled = (exact(n + F.lit(ADDED)) * F.lit(UNIT).cast("decimal(10,0)")).cast("decimal(38,0)")
    return F.lit(1).cast("long") + F.call_function("div", scaled, whole)


def _columns(cells: pa.Table, p_absent: dict[str, int]) -> tuple[int, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """The length of a block's vocabulary and, per source, where its runs start
    and their probability."""
    kind = cells.column("kind").combine_chunks().dictionary_encode()
    size, kind = len(kind.dictionary), np.asarray(kind.indices)
    source = cells.column("source").combine_chunks().dictionary_encode()
    names, source = source.dictionary.to_pylist(), np.asarray(source.indices)
    n, p, terms = (np.asarray(cells.column(c)) for c in ("n", "p", "terms"))
    lengths = np.zeros(size, np.int64)
    lengths[kind] = terms
    counts = []
    for i in np.argsort(np.bincount(source, minlength=len(names)), kind="stable")[-ORDERED_BY:]:
        counts.append(column := np.zeros(size, np.int64))
        column[kind[source == i]] = n[source == i]
    order = np.lexsort(counts) if counts else np.arange(size)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    ends = np.cumsum(lengths[order])
    runs = {}
    at = {name: np.flatnonzero(source == i) for i, name in enumerate(names)}
    for name, absent in p_absent.items():
        column = np.full(size, absent)
        if name in at:
            column[place[kind[at[name]]]] = p[at[name]]
        first = np.flatnonzero(np.diff(column, prepend=-1))
        runs[name] = np.concatenate([[0], ends])[first], column[first]
    return int(lengths.sum()), runs


def _distances(key: tuple[pa.Scalar, ...], cells: pa.Table, sources: pa.Table) -> pa.Table:
    """For each pair of sources, the sum of the differences over one block."""
    length, runs = _columns(cells, dict(zip(sources.column("source").to_pylist(), sources.column("p_absent").to_pylist())))
    made = []
    for a, b in combinations(sorted(runs), 2):
        (starts_a, p_a), (starts_b, p_b) = runs[a], runs[b]
        starts = np.union1d(starts_a, starts_b)
        apart = np.abs(p_a[np.searchsorted(starts_a, starts, "right") - 1] - p_b[np.searchsorted(starts_b, starts, "right") - 1]) if length else 0
        made.append((key[0].as_py(), a, b, int(np.sum(apart * np.diff(starts, append=length)))))
    columns = list(zip(*made)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pairs, terms)`` for documents with ``lang``, ``source`` and ``text``.

    ``pairs``: ``lang, source, other, value`` for every two sources of a language,
    both ways round.  ``terms``: ``lang, source, term, value`` for the terms that
    a source uses and prefers to its language as a whole.  Values are billionths.

    Terms are runs of letters in either case.  Null counts as an empty text,
    language or source.  A source without terms has the same probability for every
    term, and a language that keeps no term has the value 0 for all pairs.
    Repeated rows are documents of their own; other columns are ignored.
    """
    text = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    per_source = text.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = materialize(per_source, "term-counts")

    # Equal hashes of all (source, count) pairs: terms that the sources use equally often.
    same = lambda seed: F.bit_xor(F.xxhash64("source", "n", F.lit(seed)))
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.struct(same(1).alias("x"), same(2).alias("y")).alias("kind"))
    kept = materialize(kept.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "kept-terms")
    used = materialize(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")

    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("cells"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "cells", "kept", "lang_total"])
    blocks = F.ceil(F.sum("cells").over(Window.partitionBy("lang")) / COUNTS_PER_BLOCK)
    groups = materialize(groups.withColumn("blocks", F.greatest(F.lit(1).cast("long"), blocks)), "sources")

    classes = used.groupBy("lang", "kind", "source").agg(F.first("n").alias("n"), F.count("*").alias("terms"))
    cells = classes.join(groups.select("lang", "source", "total", "kept", "blocks"), ["lang", "source"]).select(
        "lang", F.expr("pmod(kind.x, blocks)").alias("block"), F.concat_ws(" ", "kind.x", "kind.y").alias("kind"), "source", "n", "terms", _share(F.col("n"), "total", "kept").alias("p"))
    absent = F.when(F.col("kept") > 0, _share(F.lit(0), "total", "kept")).otherwise(1)
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", absent.alias("p_absent"))
    parts = cells.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(_distances, "lang string, a string, b string, value long")
    apart = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("other")), F.struct(F.col("b").alias("source"), F.col("a").alias("other"))))
    pairs = apart.select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value")

    preferred = _share(F.col("n"), "total", "kept") - _share(F.col("lang_n"), "lang_total", "kept")
    terms = used.join(groups, ["lang", "source"]).select("lang", "source", "term", preferred.alias("value")).where("value > 0")
    return pairs, terms


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every source of the documents in ``folder``: all others of its
    language, the most different first, and the ``TOP_TERMS`` terms it prefers."""
    pairs, terms = source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
    rank = lambda item: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), item))
    listed = lambda df, part, item: df.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", rank(item).alias("rank"))
    return listed(pairs, "pair", "other").unionByName(listed(terms, "term", "term").where(F.col("rank") <= TOP_TERMS))
