"""FM-index over the words of one shard of documents.

The words are numbered by their place in the shard's sorted vocabulary and all
texts are laid in one sequence with a separator after each.  Its
Burrows-Wheeler transform is kept as a wavelet matrix, and every eighth word of
a text has its position stored, so that phrases are counted by backward search
and located by walking to the next stored position.
"""

from __future__ import annotations

import numpy as np

SAMPLED_EVERY = 8
_SEPARATOR = 1  # 0 stands for the end of the sequence, words start at 2


def _suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the sorted depth."""
    n = len(sequence)
    width = int(sequence.max()).bit_length()
    depth = max(1, 62 // width)
    key = np.zeros(n, np.int64)
    for j in range(min(depth, n)):
        key[: n - j] |= sequence[j:].astype(np.int64) << (width * (depth - 1 - j))
    order = np.argsort(key, kind="stable")
    first = np.concatenate([[True], np.diff(key[order]) != 0])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    while len(tied := np.flatnonzero(~first | ~np.append(first[1:], True))):
        rows = order[tied]
        after = rows + depth
        then = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[rows] * (n + 1) + then
        by = np.argsort(key, kind="stable")
        order[tied] = rows[by]
        first[tied] = np.concatenate([[True], np.diff(key[by]) != 0])
        rank[order[tied]] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        depth *= 2
    return order


class _Bits:
    """A bit sequence with rank."""

    def __init__(self, packed: np.ndarray):
        self.words = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        room = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed = np.packbits(bits, bitorder="little")
        room[: len(packed)] = packed
        return room.view(np.uint64)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)).astype(np.int64) & 1

    def ones(self, i: np.ndarray) -> np.ndarray:
        """Ones before ``i``."""
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)


def build(hashes: np.ndarray, text_sizes: np.ndarray) -> dict[str, bytes]:
    """Index of consecutive texts, given the hashes of all their words in order
    and the number of words of each text."""
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(text_sizes + 1)])
    sequence = np.full(starts[-1], _SEPARATOR, np.int32)
    text = np.repeat(np.arange(len(text_sizes)), text_sizes)
    sequence[np.arange(len(hashes)) + text] = numbers + 2
    order = _suffix_order(sequence)
    last = sequence[order - 1]
    planes = []
    for level in reversed(range(int(sequence.max()).bit_length())):
        bit = (last >> level) & 1 == 1
        planes.append(_Bits.pack(bit))
        last = np.concatenate([last[~bit], last[bit]])
    within = np.arange(len(sequence)) - np.repeat(starts[:-1], text_sizes + 1)
    stored = (within % SAMPLED_EVERY == 0)[order]
    return {
        "vocabulary": vocabulary.tobytes(),
        "starts": starts.tobytes(),
        "first_rows": np.concatenate([[0], np.cumsum(np.bincount(sequence))]).astype(np.int32).tobytes(),
        "planes": np.concatenate(planes).tobytes(),
        "stored": _Bits.pack(stored).tobytes(),
        "positions": order[stored].astype(np.int32).tobytes(),
    }


class FmIndex:
    """Searches what ``build`` returned."""

    def __init__(self, parts: dict[str, bytes]):
        self.vocabulary = np.frombuffer(parts["vocabulary"], np.uint64)
        self.starts = np.frombuffer(parts["starts"], np.int64)
        self.first_rows = np.frombuffer(parts["first_rows"], np.int32).astype(np.int64)
        self.size = int(self.starts[-1])
        planes = np.frombuffer(parts["planes"], np.uint64).reshape(-1, self.size // 64 + 1)
        self.levels = [(bits := _Bits(p), self.size - int(bits.before[-1])) for p in planes]
        self.stored = _Bits(np.frombuffer(parts["stored"], np.uint64))
        self.positions = np.frombuffer(parts["positions"], np.int32)

    def _follow(self, symbol: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """Rows reached from ``rows`` by putting ``symbol`` in front."""
        ends = [np.zeros_like(symbol), *rows]
        for level, (bits, zeros) in zip(reversed(range(len(self.levels))), self.levels):
            one = (symbol >> level) & 1 == 1
            ends = [np.where(one, zeros + (r := bits.ones(i)), i - r) for i in ends]
        return [self.first_rows[symbol] + i - ends[0] for i in ends[1:]]

    def _before(self, rows: np.ndarray) -> np.ndarray:
        """The symbol in front of each row's suffix."""
        symbol = np.zeros_like(rows)
        for bits, zeros in self.levels:
            one = bits.get(rows)
            ones = bits.ones(rows)
            rows = np.where(one == 1, zeros + ones, rows - ones)
            symbol = symbol << 1 | one
        return symbol

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Finds ``phrases`` (rows of word hashes, ``lengths`` of them used):
        the phrase and the position of every occurrence."""
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        if not len(self.vocabulary) or not len(phrases):
            return found
        number = np.minimum(np.searchsorted(self.vocabulary, phrases), len(self.vocabulary) - 1)
        unused = np.arange(phrases.shape[1]) >= lengths[:, None]
        which = np.flatnonzero(((self.vocabulary[number] == phrases) | unused).all(1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for j in reversed(range(phrases.shape[1])):
            used = np.flatnonzero(j < lengths[which])
            low[used], high[used] = self._follow(number[which[used], j] + 2, low[used], high[used])
            left = low < high
            which, low, high = which[left], low[left], high[left]
        count = high - low
        if not len(count):
            return found
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        position, open_, steps = np.zeros_like(rows), np.arange(len(rows)), 0
        while len(open_):
            here = self.stored.get(rows) == 1
            position[open_[here]] = self.positions[self.stored.ones(rows[here])] + steps
            rows, open_, steps = rows[~here], open_[~here], steps + 1
            if len(rows):
                (rows,) = self._follow(self._before(rows), rows)
        return np.repeat(which, count), position
