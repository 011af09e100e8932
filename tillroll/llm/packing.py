"""Best-fit packing of documents into training sequences of several lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import token_counts

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
# Pieces packed together; a task with more packs them in turns.
PIECES_AT_ONCE = 100_000

_PACKED = "doc_id long, piece int, start long, length long, sequence string, sequence_length int, position int"


def sequence_cost(length: int) -> float:
    """Cost of one training step over a sequence: its tokens, attention, which
    grows with the square, and a fixed part."""
    return 64 + length + length * length / 32768


def pack(pieces: Sequence[int], lengths: Sequence[int] = SEQUENCE_LENGTHS) -> list[tuple[int, int, int]]:
    """For each piece (none empty or longer than the longest sequence): the
    number of its sequence, that sequence's length and the position in it.

    Pieces are placed longest first, each where it leaves the least room.  If it
    fits nowhere, a sequence opens whose length costs least for each token it
    can get from what is still unplaced.  Finally every sequence shrinks to the
    shortest length that holds its contents.
    """
    lengths = sorted(lengths)
    cost = {c: sequence_cost(c) for c in lengths}
    used: list[int] = []
    with_room: dict[int, list[int]] = {}  # by free room
    rooms: list[int] = []  # the keys of with_room in order
    placed = [(0, 0)] * len(pieces)
    unplaced = sum(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i]):
        size = pieces[i]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            sequence = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            room = min((c for c in lengths if c >= size), key=lambda c: cost[c] / min(c, unplaced))
            sequence = len(used)
            used.append(0)
        placed[i] = (sequence, used[sequence])
        used[sequence] += size
        unplaced -= size
        if room > size:
            if room - size not in with_room:
                with_room[room - size] = []
                insort(rooms, room - size)
            with_room[room - size].append(sequence)
    final = [lengths[bisect_left(lengths, u)] for u in used]
    return [(s, final[s], p) for s, p in placed]


def pack_documents(sizes: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Places documents of given ``length`` (``doc_id, length``) in sequences.

    One row per piece: a document longer than the longest sequence is cut into
    pieces that fill whole sequences, and a rest.  ``start`` is the piece's
    place in its document, ``position`` its place in the sequence.  A document
    of null or zero length has one empty piece in no sequence.  Repeated rows
    are packed like any others; other columns are ignored.
    """
    longest = max(lengths)
    size = F.coalesce(F.col("length").cast("long"), F.lit(0))
    last = F.greatest(F.ceil(size / longest) - 1, F.lit(0))
    pieces = sizes.select(F.col("doc_id").cast("long"), size.alias("size"), F.posexplode(F.sequence(F.lit(0).cast("long"), last)).alias("piece", "n"))
    pieces = pieces.select("doc_id", "piece", (F.col("n") * longest).alias("start"), F.least(F.lit(longest), F.col("size") - F.col("n") * longest).alias("length"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, turn = [], 0

        def packed() -> pd.DataFrame:
            frame = pd.concat(held, ignore_index=True)
            filled = frame["length"] > 0
            where = pd.DataFrame(pack(frame.loc[filled, "length"].tolist(), lengths), index=frame.index[filled], columns=["sequence", "sequence_length", "position"])
            frame = frame.join(where.astype("Int64"))
            name = f"{TaskContext.get().partitionId()}-{turn}-"
            frame["sequence"] = [None if pd.isna(s) else f"{name}{s}" for s in frame["sequence"]]
            return frame

        for frame in frames:
            held.append(frame.astype({"doc_id": "Int64"}))
            if sum(map(len, held)) >= PIECES_AT_ONCE:
                yield packed()
                held, turn = [], turn + 1
        if held:
            yield packed()

    # In a fixed order, so that a task that runs again places its pieces alike.
    return pieces.sortWithinPartitions("doc_id", "piece", "length").mapInPandas(place, _PACKED)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """The documents of ``folder``, measured in tokens, packed.  ``tokenizer``
    and ``cache`` are those of ``token_counts.document_tokens``."""
    counts = token_counts.document_tokens(spark, folder, tokenizer, cache)
    return pack_documents(counts.select("doc_id", F.col("n_tokens").alias("length")))
