"""Words of whole Arrow text columns as numpy arrays.

Texts are handled as UTF-8 bytes: every separator used here is an ASCII
character, so words end at the same places as in code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

#: All but white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: ASCII letters and everything beyond ASCII.
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False

#: Lower-cases A-Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``CHUNK_BYTES`` of ``column``
    and at most ``CHUNK_ROWS`` rows."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes + CHUNK_BYTES / CHUNK_ROWS) // CHUNK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a space between texts, and the offset
    where each text ends.  Null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    filled = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False).astype(np.int64)) + np.arange(len(filled))
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(filled)], pa.int32()), filled), " ")
    return np.frombuffer(whole[0].as_buffer(), np.uint8), ends


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def words_before(starts: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """For text i, how many words lie before it, and one more entry for all."""
    return np.concatenate([[0], np.searchsorted(starts, text_ends)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def sequence_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``symbols[start:end]``; equal sequences of symbols have
    equal hashes wherever they stand."""
    if len(_powers[0]) <= len(symbols):
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(len(symbols) * 5 // 4 + 1024, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    summed = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers[0][: len(symbols)], out=summed[1:])
    return mixed((summed[ends] - summed[starts]) * _powers[1][starts])


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit symbol for each byte."""
    return _CODES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return sequence_hashes(byte_codes(data), starts, ends)
