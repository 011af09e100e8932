"""Secret scans that look through encodings.

A text is scanned as it stands.  Then its URL and Unicode escapes are undone,
and base64 runs are decoded and, where they hold compressed data, unpacked.
Each result is scanned and unwrapped in turn until nothing new comes out.
What is found in a layer is reported at the place in the original text from
which that layer was decoded.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: (start, number of the kind, end), in code points, end exclusive.
Span = tuple[int, int, int]
KINDS = ("assign", "access", "hex")

# The shortest base64 run that is decoded: twelve bytes.
BASE64_CHARS = 16
# Unpacked data is read in pieces.  A piece ends before a run of characters that may
# go on in the next one, such as base64; only a longer run than RUN_CHARS is cut.
# Pieces overlap by as much as may stand between the name of a secret and its value.
PIECE_BYTES, RUN_CHARS, OVERLAP_CHARS = 4 << 20, 32 << 20, 4096
MASK = "[removed]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U000[0-9A-Fa-f]{5}")
_BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{BASE64_CHARS},}}={{0,2}}")
# The shortest secret, or encoded one, has twelve ASCII characters: token=abcdef.
_READABLE = re.compile(rb"[\x20-\x7e]{12}")
# The rest of wrapped base64: a line of its characters after a line end, which may be escaped.
_NEXT_LINE = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t>]*([A-Za-z0-9+/_-]+)((?:={1,2}(?![A-Za-z0-9+/_=-]))?)")
# How gzip, zlib, bzip2 and xz data begins in base64, at the start or after a prefix such as api/ or id_.
_PACKED = re.compile(r"(?<![A-Za-z0-9+])(?:H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]|Qlpo|[/_]Td6WFo)")
# A run at the end of a text that is read backwards: secrets, base64 with its line ends, escapes.
_LAST_RUN = re.compile(r"(?:[A-Za-z0-9+/_.=%\\-]++|[ \t>]*+\n\r?)*+")
_UNPACKERS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor))


def scan(text: str) -> list[Span]:
    """Secrets that stand in ``text`` unencoded."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "apikey", "api_key")):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _unescaped(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]] | None:
    """``text`` without its escapes, and a function from spans of the result to
    spans of ``text``; None if nothing can be undone."""
    parts, at, length = [], 0, 0
    decoded_at, starts, ends = [], [], []
    for m in _ESCAPES.finditer(text):
        if m[0][0] == "%":
            try:
                chars = bytes.fromhex(m[0].replace("%", "")).decode()
            except UnicodeDecodeError:
                continue
            widths = [3 * len(c.encode()) for c in chars]
        else:
            code = int(m[0][2:], 16)
            if code > 0x10FFFF:
                continue
            chars, widths = chr(code), [len(m[0])]
        parts += [text[at : m.start()], chars]
        length += m.start() - at
        at = m.start()
        for width in widths:
            decoded_at.append(length)
            starts.append(at)
            ends.append(at := at + width)
            length += 1
    if not parts:
        return None

    def place(i: int) -> tuple[int, int]:
        k = bisect_right(decoded_at, i) - 1
        if k >= 0 and decoded_at[k] == i:
            return starts[k], ends[k]
        i += ends[k] - decoded_at[k] - 1 if k >= 0 else 0
        return i, i + 1

    return "".join([*parts, text[at:]]), lambda a, b: (place(a)[0], place(b - 1)[1])


def _unpacked(data: bytes) -> Iterator[tuple[str, Callable[[int], int]]]:
    """``data`` as text, if it may hold a secret, and what it unpacks to, in
    overlapping pieces; each with a function that tells how many bytes of
    ``data`` its first characters need.  Bytes that are not UTF-8 stand as lone
    surrogates."""
    if _READABLE.search(data):
        plain = data.decode(errors="surrogateescape")
        yield plain, lambda end: len(plain[:end].encode(errors="surrogateescape"))
    make = next((make for magic, make in _UNPACKERS if data.startswith(magic)), None)
    if make is None:
        return
    unpacker, decoder, text, size = make(), codecs.getincrementaldecoder("utf-8")("surrogateescape"), "", len(data)
    whole = lambda end: size - len(unpacker.unused_data)
    more = True
    while more:
        try:
            piece = unpacker.decompress(data, PIECE_BYTES)
        except (zlib.error, OSError, EOFError, lzma.LZMAError):
            piece = b""
        data = getattr(unpacker, "unconsumed_tail", b"")
        more = bool(piece) and not unpacker.eof
        text += decoder.decode(piece)
        run = len(_LAST_RUN.match(text[::-1])[0]) if more else 0
        end = len(text) - (run if run < RUN_CHARS else 0)
        if end > OVERLAP_CHARS or not more:
            yield text[:end], whole
            text = text[max(0, end - OVERLAP_CHARS) :]


def _base64_runs(text: str) -> Iterator[tuple[list[str], int, int, int]]:
    """Base64 in ``text``: its lines, where it starts, where it ends without
    its last line, and where with it.  Both ends are the same unless the last
    line may be other text that follows."""
    at = 0
    while first := _BASE64.search(text, at):
        lines, ends, pads = [first[0].rstrip("=")], [first.end()], first[0].count("=")
        # All lines but the first and the last are equally long.
        while not pads and (len(lines) < 3 or len(lines[-1]) == len(lines[1])) and (line := _NEXT_LINE.match(text, ends[-1])):
            if len(lines) > 1 and len(line[1]) > len(lines[1]):
                break
            lines.append(line[1])
            ends.append(line.end())
            pads = len(line[2])
        whole = (sum(map(len, lines)) + pads) % 4 == 0 and (pads or len(lines) > 2)
        at = ends[-1] if len(lines) == 1 or whole else ends[-2]
        yield lines, first.start(), at, ends[-1]


def _decoded(run: str) -> bytes:
    run = run.replace("-", "+").replace("_", "/")
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _base64_layers(text: str) -> Iterator[tuple[str, Callable[[int, int], tuple[int, int]]]]:
    """What base64 in ``text`` holds, each with a function from its spans to
    the place of the base64."""
    for lines, start, sure_end, end in _base64_runs(text):
        run = "".join(lines)
        sure = len(run) if sure_end == end else len(run) - len(lines[-1])
        # Plain text shows from any start in step with it, whatever stands before; packed data only from its own.
        packed = [m.start() - m.string.count("\n", 0, m.start()) for m in _PACKED.finditer("\n".join(lines))]
        for skip in sorted({0, 1, 2, 3, *packed}):
            for layer, needed in _unpacked(_decoded(run[skip:])):
                yield layer, lambda a, b, skip=skip, needed=needed, start=start, sure=sure, ends=(sure_end, end): (start, ends[skip + -(-needed(b) * 4 // 3) > sure])


def scan_layers(text: str) -> list[Span]:
    """Secrets in ``text`` and in everything encoded in it, in order."""
    found, seen = set(scan(text)), set()
    work: list[tuple[str, Callable[[int, int], tuple[int, int]]]] = [(text, lambda a, b: (a, b))]
    while work:
        layer, place = work.pop()
        inner = []
        if ("%" in layer or "\\" in layer) and (plain := _unescaped(layer)):
            inner.append((plain[0], lambda a, b, place=place, back=plain[1]: place(*back(a, b))))
        inner += [(piece, lambda a, b, place=place, back=back: place(*back(a, b))) for piece, back in _base64_layers(layer)]
        for deeper, back in inner:
            # Compressed data can unpack to itself: a layer is opened once at each place.
            key = (hashlib.sha256(deeper.encode(errors="surrogatepass")).digest(), back(0, len(deeper)))
            if deeper and key not in seen:
                seen.add(key)
                found.update((*(at := back(start, end))[:1], kind, at[1]) for start, kind, end in scan(deeper))
                work.append((deeper, back))
    return sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``; ``plain``, the secrets that stand in
    its text unencoded; ``spans``, these and all that were found by decoding.
    Both are arrays of ``(start, kind, end)``, ordered, with ``kind`` a
    position in ``KINDS``.

    A null or empty text has none.  Repeated rows each get their row; other
    columns are ignored.
    """
    schema = "doc_id long, plain array<array<int>>, spans array<array<int>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [pa.array([find(t) for t in texts], pa.list_(pa.list_(pa.int32()))) for find in (scan, scan_layers)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "plain", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


@F.pandas_udf(StringType())
def masked(texts: pd.Series) -> pd.Series:
    """Each text with its secrets replaced by ``MASK``; null stays null."""

    def mask(text: str) -> str:
        parts, at = [], 0
        for start, _, end in scan_layers(text):
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    return pd.Series([None if t is None else mask(t) for t in texts], dtype=object)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: how many secrets of each kind stand in its
    text unencoded, a digest of them, and all spans with the decoded ones."""
    names = F.array(*map(F.lit, KINDS))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s[1]), s[0], s[2])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s[1] == kind)).cast("long")
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
                        F.sha2(told(F.col("plain")), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
