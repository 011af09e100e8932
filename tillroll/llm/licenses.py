"""License scans: wording that must match exactly, around optional and
replaceable regions.

Every template (see :mod:`tillroll.llm.license_texts`) is compiled into an
automaton over words.  Its first words, which no region interrupts, say where in
a text it can begin; only there does it run.  All beginnings run side by side in
one pass, so the work grows with the text and the template, not with the number
of beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.license_texts import NOTICES, TEXTS

NOTICE, TEXT = "notice", "text"
# Words that begin a template and are looked up in all texts at once.
FIRST_WORDS = 3

MATCHES = "array<struct<label: string, kind: string, start: long, end: long>>"

_TAG = re.compile(r"<<(.*?)>>", re.S)
_ANY_TEXT = re.compile(r"\.(?:(\*)|(\+)|\{([01]),(\d+)\})")


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    data = np.frombuffer(text, np.uint8)
    return np.where(words.ALPHANUMERIC[data], words.LOWER[data], 0x20).astype(np.uint8).tobytes().split()


@dataclass
class State:
    """``by_word``: the next state for a word; ``free``: states that follow
    without one; ``any_word``: the next state for any word, while the words
    skipped so far have at most ``limit`` bytes."""

    by_word: dict[bytes, int] = field(default_factory=dict)
    free: list[int] = field(default_factory=list)
    any_word: int | None = None
    limit: float = 0


class Automaton:
    """A template as states over words.  Regions at its very beginning or end
    decide nothing and are left out."""

    def __init__(self, template: str):
        self.states = [State()]
        self.first_words: list[bytes] = []
        self.start = self.end = at = 0
        optional: list[int] = []
        open_start = True  # no region since the first mandatory word
        for i, part in enumerate(_TAG.split(template)):
            if i % 2 == 0:
                for word in split_words(part.encode()):
                    if not optional and not self.first_words:
                        self.start, open_start = at, True
                    at = self._follow(at, word)
                    if not optional:
                        self.end = at
                        if open_start and len(self.first_words) < FIRST_WORDS:
                            self.first_words.append(word)
                continue
            open_start = False
            if part == "beginOptional":
                optional.append(at)
                at = self._free(at)  # so that a region of its own begins here
            elif part == "endOptional":
                self.states[optional.pop()].free.append(at := self._free(at))
            elif wording := re.fullmatch(r'var;.*?match="(.*)"', part, re.S):
                at = self._replaceable(at, wording[1])
                if not optional and self.first_words and not _ANY_TEXT.fullmatch(wording[1]):
                    self.end = at
            else:
                raise ValueError(f"unknown tag <<{part}>>")
        if optional or not self.first_words:
            raise ValueError("a template needs mandatory words and an end for every optional region")

    def _new(self) -> int:
        self.states.append(State())
        return len(self.states) - 1

    def _free(self, at: int) -> int:
        self.states[at].free.append(new := self._new())
        return new

    def _follow(self, at: int, word: bytes) -> int:
        self.states[at].by_word[word] = new = self._new()
        return new

    def _replaceable(self, at: int, wording: str) -> int:
        after = self._new()
        if any_text := _ANY_TEXT.fullmatch(wording):
            star, plus, least, most = any_text.groups()
            before, inside = self._free(at), self._new()
            for state in before, inside:
                self.states[state].any_word, self.states[state].limit = inside, int(most) if most else float("inf")
            self.states[inside].free.append(after)
            if star or least == "0":
                self.states[before].free.append(after)
            return after
        for choice in wording.split("|"):
            if set(choice) & set("*+?[](){}^$\\"):
                raise ValueError(f"only lists of texts and any text can be matched, not {wording}")
            end = self._free(at)
            for word in split_words(choice.encode()):
                end = self._follow(end, word)
            self.states[end].free.append(after)
        return after

    def places(self, text: list[bytes], beginnings: list[int]) -> dict[int, int]:
        """Where the template stands in ``text``: first word to the word after
        the last.  Of beginnings that meet in one region the last counts."""
        found: dict[int, int] = {}
        now: dict[int, tuple[float, int]] = {}  # state: bytes skipped, minus the beginning

        def reach(states: dict[int, tuple[float, int]], state: int, skipped: float, beginning: int) -> None:
            if states.get(state, (float("inf"), 0)) <= (skipped, beginning):
                return
            states[state] = skipped, beginning
            for other in self.states[state].free:
                reach(states, other, 0, beginning)

        waiting = sorted(beginnings, reverse=True)
        at = 0
        while now or waiting:
            if not now:
                at = waiting[-1]
            if waiting and waiting[-1] == at:
                reach(now, self.start, 0, -waiting.pop())
            if at == len(text):
                break
            word, after = text[at], {}
            for state, (skipped, beginning) in now.items():
                here = self.states[state]
                if word in here.by_word:
                    reach(after, here.by_word[word], 0, beginning)
                if here.any_word is not None and skipped + len(word) <= here.limit:
                    reach(after, here.any_word, skipped + len(word) + 1, beginning)
            at, now = at + 1, after
            if self.end in now:
                found.setdefault(-now[self.end][1], at)
        return found


def _beginnings(hashes: np.ndarray, automata: list[Automaton]) -> Iterator[np.ndarray]:
    """For each automaton, the words where its first words stand."""
    runs = {}
    for automaton in automata:
        n = len(automaton.first_words)
        if n not in runs:
            at = np.arange(max(0, len(hashes) - n + 1))
            runs[n] = words.sequence_hashes(hashes, at, at + n)
        data = np.frombuffer(b" ".join(automaton.first_words), np.uint8)
        own = words.word_hashes(data, *words.word_spans(data, words.ALPHANUMERIC))
        yield np.flatnonzero(runs[n] == words.sequence_hashes(own, np.array([0]), np.array([n])))


def find_licenses(docs: DataFrame, texts: Mapping[str, str] = TEXTS, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per document: ``doc_id, n_words`` and ``matches``, the places
    ``(label, kind, start, end)`` of license texts and notices, counted in words
    from 0, in the order of their start.

    ``texts`` and ``notices`` are templates by label.  Case and punctuation are
    ignored.  A null or empty text has no words and no matches.  Repeated rows
    each get their row; other columns are ignored.
    """
    kinds = [(label, kind, Automaton(t)) for kind, given in ((NOTICE, notices), (TEXT, texts)) for label, t in given.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches, "text"):
            data, text_ends = words.text_bytes(chunk.column("text"))
            data = words.LOWER[data]
            starts, ends = words.word_spans(data, words.ALPHANUMERIC)
            before = words.words_before(starts, text_ends)
            split: dict[int, list[bytes]] = {}
            matches: list[list[tuple[str, str, int, int]]] = [[] for _ in text_ends]
            for (label, kind, automaton), at in zip(kinds, _beginnings(words.word_hashes(data, starts, ends), [k[2] for k in kinds])):
                text = np.searchsorted(before, at, "right") - 1
                for i in np.unique(text).tolist():
                    if i not in split:
                        split[i] = split_words(data[text_ends[i - 1] if i else 0 : text_ends[i]].tobytes())
                    places = automaton.places(split[i], (at[text == i] - before[i]).tolist())
                    matches[i] += [(label, kind, start, end) for start, end in places.items()]
            found = [[dict(zip(("label", "kind", "start", "end"), m)) for m in sorted(ms, key=lambda m: (m[2], m))] for ms in matches]
            place = pa.struct({"label": pa.string(), "kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(np.diff(before)), pa.array(found, pa.list_(place))], ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, n_words long, matches {MATCHES}")


def covered_words() -> F.Column:
    """How many words lie in ``matches``, which are in the order of their start."""
    step = lambda seen, m: F.struct(
        (seen["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], seen["to"]))).alias("n"), F.greatest(seen["to"], m["end"]).alias("to"))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate("matches", nothing, step, lambda seen: seen["n"])


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document of ``folder`` names or holds.  The base
    columns are about notices alone; ``score`` is the share of a document's words
    that are license wording."""
    notice = F.filter("matches", lambda m: m["kind"] == NOTICE)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        "n_words",
        F.size(notice).cast("long").alias("n_base"),
        F.array_min(F.transform(notice, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(notice, lambda m: m["start"])).alias("last_word"),
        labels(notice).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, covered_words() / F.col("n_words")).otherwise(0.0).alias("score"),
    )
