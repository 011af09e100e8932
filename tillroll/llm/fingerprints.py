"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on the characters near
by, the phrases into longer phrases, and so on.  A phrase is named by its
contents, so equal stretches of two texts get equal names inside, wherever they
stand.  A fingerprint keeps a few names of three levels, with which two texts
are compared.

Cuts come from deterministic coin tossing: runs of one symbol become a symbol;
each symbol is then labelled with the lowest bit in which it differs from the
one before, which leaves neighbours different and after a few turns has only
small labels; a phrase starts at every label larger than both its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words

#: Names kept of phrases of about 3, 9 and 27 bytes.
KEPT = (8, 16, 40)
# Texts are compared on the longest phrases of which both have this many.
ENOUGH = 8


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels, different for neighbours; ``first`` are the places where a
    text starts, whose symbols have no left neighbour."""
    for _ in range(3):
        before = np.roll(symbols, 1)
        before[first] = ~symbols[first]
        apart = symbols ^ before
        bit = np.bitwise_count((apart & (~apart + symbols.dtype.type(1))) - symbols.dtype.type(1))
        symbols = bit * np.uint8(2) + ((symbols >> bit.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)
    return symbols


def _phrases(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that ``symbols`` form, and the text of each."""
    new = np.ones(len(symbols), bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (text[1:] != text[:-1])
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(symbols))).astype(np.uint64)
    symbols, text = symbols[runs], text[runs]
    symbols = np.where(lengths > 1, words.mixed(symbols + lengths), symbols)
    start = np.ones(len(symbols), bool)
    start[1:] = text[1:] != text[:-1]
    label = _labels(symbols, np.flatnonzero(start))
    peak = np.zeros(len(symbols), bool)
    peak[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~start[2:]
    starts = np.flatnonzero(start | peak)
    return words.sequence_hashes(symbols, starts, np.append(starts[1:], len(symbols))), text[starts]


def fingerprints(texts: pa.Array) -> list[str]:
    """A fingerprint for each text; equal texts have equal ones.  A null or empty
    text has one without names."""
    kept: list[list[str]] = [[] for _ in range(len(texts))]
    data, ends = words.text_bytes(texts)
    sizes = np.diff(np.concatenate([[-1], ends])) - 1
    text = np.repeat(np.arange(len(texts)), sizes)
    symbols = words.byte_codes(data[np.arange(len(text)) + text])
    for most in KEPT:
        if len(symbols):
            symbols, text = _phrases(symbols, text)
        names = np.unique(text.astype(np.uint64) << np.uint64(32) | symbols >> np.uint64(32))
        firsts = np.searchsorted(names, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
        names = names.astype(">u4")
        for i, (a, b) in enumerate(zip(firsts, firsts[1:])):
            kept[i].append(names[a : min(b, a + most)].tobytes().hex())
    return [".".join(k) for k in kept]


def likeness(one: str, other: str) -> float:
    """Estimated share of phrases, 0 to 1, that two fingerprinted texts have in
    common.  Two empty texts are alike."""
    if one == other:
        return 1.0
    levels = [(_names(a), _names(b), most) for a, b, most in zip(one.split("."), other.split("."), KEPT)]
    a, b, most = next((x for x in reversed(levels) if min(len(x[0]), len(x[1])) >= ENOUGH), levels[0])
    smallest = sorted(a | b)[:most]
    common = sum(x in a and x in b for x in smallest)
    return 2 * common / (len(smallest) + common) if smallest else 1.0


def _names(level: str) -> set[str]:
    return {level[i : i + 8] for i in range(0, len(level), 8)}


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document.  Repeated rows each get
    their row; other columns are ignored."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(fingerprints(chunk.column("text")), pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, fingerprint string")
