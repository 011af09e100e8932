"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with the same set of n-grams are one class, and classes are compared:

1. An n-gram's hash decides its group.  Similar sets differ in so few n-grams
   that, with one group more than that, some group must be the same in both.
   Classes that share a group's contents are put in one family; others cannot
   be similar.  A family holds sets of one band of sizes, and those just below it
   as guests, so that chance likenesses don't chain short texts to long ones.
   N-grams of widespread passages are left out of the groups, so that such a
   passage alone makes no family.
2. In a family every set becomes a point, its count of n-grams in each of many
   groups, in an R-tree.  The summed minima of two points' coordinates bound the
   overlap of the sets, and those of a point and a node's upper corner bound it
   for all sets below.  What survives is compared exactly.  A large family is first
   split by its points alone, which take a small part of the room of the sets.
3. Links between classes are joined to components.

Only as many links leave a task as connect its classes, so a large group of near
copies costs no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.graph import components
from tillroll.session import materialize

# N-grams of one family that a task compares with as many others.
FAMILY_BLOCK = 2_000_000
# The same where only their points are compared.
POINTS_BLOCK = 4_000_000
LEAF = 256
# Counters that tell widespread n-grams from others.
COUNTERS_BITS = 20
_HASH_BITS = 50  # the other bits number the text within a chunk
_BAND = 1.5  # sizes of sets grow by this factor from band to band


@dataclass(frozen=True)
class Likeness:
    """``percent`` similarity of sets of ``ngram`` words."""

    ngram: int
    percent: int

    def similar(self, common, sizes):
        """Whether sets with ``common`` members and ``sizes`` in all suffice."""
        return common * (100 + self.percent) >= self.percent * sizes

    @lru_cache(maxsize=None)
    def bands(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Smallest set size of each band, its number of groups, and how many
        of these may be empty."""
        lows, groups, spare = [1], [], []
        while lows[-1] < 1 << 31:
            lows.append(max(lows[-1] + 1, math.ceil(lows[-1] * _BAND)))
            apart = (100 - self.percent) * 2 * (lows[-1] - 1) // (100 + self.percent)  # most n-grams that two similar sets don't share
            empty = 0
            for _ in range(20 if apart else 0):
                empty = 2 + math.ceil(2 * (apart + 1 + empty) * math.exp(-lows[-2] / (apart + 1 + empty)))
            groups.append(apart + 1 + empty if apart else 0)
            spare.append(empty)
        return np.array(lows[:-1]), np.array(groups), np.array(spare)


def _sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text, sorted, one text after the
    other, and the number of them before each text."""
    data, text_ends = words.text_bytes(texts)
    starts, ends = words.word_spans(data, words.NOT_SPACE)
    hashes, before = words.word_hashes(words.LOWER[data], starts, ends), words.words_before(starts, text_ends)
    sizes = np.diff(before)
    count = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))  # a shorter text is one n-gram
    text = np.repeat(np.arange(len(sizes)), count)
    first = before[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    grams = words.sequence_hashes(hashes, first, first + np.minimum(n, sizes[text])) >> np.uint64(64 - _HASH_BITS)
    members = np.unique(text.astype(np.uint64) << np.uint64(_HASH_BITS) | grams)
    at = np.searchsorted(members, np.arange(len(sizes) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return members & np.uint64((1 << _HASH_BITS) - 1), at


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[at[1:]] - total[at[:-1]]


def _set_keys(members: np.ndarray, at: np.ndarray) -> np.ndarray:
    """An even hash of each whole set.  The odd number after it stands for the set as
    a guest in the next band."""
    return words.mixed(_sums(words.mixed(members), at) + np.diff(at).astype(np.uint64)) & ~np.uint64(1)


def _group_keys(members: np.ndarray, at: np.ndarray, like: Likeness, widespread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the contents of each set's groups, and the owner of each: twice the
    set's number, and one more for its groups in the next band.

    Groups leave out ``widespread`` n-grams, which changes nothing for similar
    sets: they still differ in as few.  A set that keeps too little for that has
    keys of its full groups, too."""
    sizes = np.diff(at)
    rare = ~widespread[members >> np.uint64(_HASH_BITS - COUNTERS_BITS)]
    before = np.concatenate([[0], np.cumsum(rare)])[at]
    keys, owners, hollow = _keys_of(members[rare], before, sizes, like)
    if len(hollow):
        chosen = np.zeros(len(sizes), bool)
        chosen[hollow] = True
        full, of, still = _keys_of(members, at, np.where(chosen, sizes, 0), like)
        keys, owners = [*keys, *(words.mixed(k + np.uint64(1)) for k in full)], [*owners, *of]
        for i in still:  # two such sets may share nothing but empty groups
            band = np.searchsorted(like.bands()[0], sizes[i], "right") - 1
            keys.append(words.mixed(np.array([band, band + 1], np.uint64)))
            owners.append(np.array([2 * i, 2 * i + 1]))
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *owners])


def _keys_of(members: np.ndarray, at: np.ndarray, sizes: np.ndarray, like: Likeness) -> tuple[list, list, np.ndarray]:
    """Keys of the groups that ``members`` fill, for sets of full ``sizes``, their
    owners, and the sets with too many empty groups.  A set close to the next
    band's sizes has keys there, too."""
    lows, groups, spare = like.bands()
    kept, own, top = np.diff(at), np.searchsorted(lows, sizes, "right") - 1, len(lows) - 1
    keys, owners, hollow = [], [], [np.zeros(0, np.int64)]
    for guest, band, chosen in ((0, own, sizes > 0), (1, own + 1, (sizes > 0) & (100 * sizes >= like.percent * lows[np.minimum(own + 1, top)]))):
        band = np.minimum(band, top)
        which = np.flatnonzero(chosen & (groups[band] > 0))
        owner = np.repeat(which, kept[which])
        filled = np.zeros(len(sizes), np.int64)
        if len(owner):
            member = members[np.repeat(at[which] - np.cumsum(kept[which]) + kept[which], kept[which]) + np.arange(len(owner))]
            group = (member >> np.uint64(10)) * groups[band[owner]].astype(np.uint64) >> np.uint64(_HASH_BITS - 10)
            edges = np.concatenate([[0], np.flatnonzero((group[1:] != group[:-1]) | (owner[1:] != owner[:-1])) + 1, [len(owner)]])
            first = edges[:-1]
            place = words.mixed(band[owner[first]].astype(np.uint64) << np.uint64(32) | group[first])
            keys.append(words.mixed(_sums(words.mixed(member), edges) ^ place))
            owners.append(2 * owner[first] + guest)
            filled = np.bincount(owner[first], minlength=len(sizes))
        hollow.append(which[groups[band[which]] - filled[which] > spare[band[which]]])
    return keys, owners, np.unique(np.concatenate(hollow))


def _widespread(texts: DataFrame, like: Likeness) -> np.ndarray:
    """Which counters hold far more documents than their like.  N-grams share
    2^``COUNTERS_BITS`` counters by hash, so the table's size is fixed."""
    parts, size = 64, (1 << COUNTERS_BITS) // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(parts * size, np.int64)
        for chunk in words.chunks(batches, "text"):
            members, _ = _sets(chunk.column("text"), like.ngram)
            total += np.bincount((members >> np.uint64(_HASH_BITS - COUNTERS_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([t.astype(np.uint32).tobytes() for t in np.split(total, parts)], pa.binary())], ["part", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in part.column("counts").to_pylist())
        return pa.table({"part": part.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    counted = texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    found = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in counted}
    counts = np.concatenate([found.get(p, np.zeros(size, np.int64)) for p in range(parts)])
    usual = np.median(counts)
    return counts > usual + 6 * math.sqrt(usual) + 20


def _stars(bucket: pa.Table) -> pa.Table:
    """Links every class with the smallest one that has the same group."""
    keys, classes = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), t) for c, t in (("keys", np.uint32), ("classes", np.int64)))
    order = np.lexsort((classes, keys))
    keys, classes = keys[order], classes[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    hub = classes[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    pairs = np.unique(np.stack([classes, hub], 1)[classes != hub], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


class _Node:
    """A part of the R-tree: upper corner and smallest size of its points."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self.members, self.children = members, []
        if len(members) > LEAF:
            inside = points[members]
            by = np.argsort(inside[:, np.argmax(np.ptp(inside, axis=0))], kind="stable")
            self.children = [_Node(points, sizes, part) for part in np.array_split(members[by], min(16, -(-len(members) // LEAF)))]
            self.corners = np.stack([c.upper for c in self.children])
            self.least = np.array([c.smallest for c in self.children])
        self.upper, self.smallest = points[members].max(0), sizes[members].min()


def _points(sets: list[np.ndarray], groups: np.ndarray) -> list[np.ndarray]:
    """Each set's count of n-grams in each of its number of ``groups``."""
    return [np.bincount((s % np.uint64(g)).astype(np.int64), minlength=g) for s, g in zip(sets, groups)]


def _links(
    points: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, like: Likeness, sets: list[np.ndarray] | None = None
) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` members that connect all that are
    connected by similar pairs; without ``sets``, by pairs whose points allow it."""
    root = list(range(len(points)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    tree, found = _Node(points, sizes, right), []
    for i in left.tolist():
        open_ = [tree]
        while open_:
            node = open_.pop()
            if node.children:
                near = like.similar(np.minimum(node.corners, points[i]).sum(1), node.least + sizes[i])
                open_ += [c for c, is_near in zip(node.children, near) if is_near]
                continue
            near = like.similar(np.minimum(points[node.members], points[i]).sum(1), sizes[node.members] + sizes[i])
            for j in node.members[near].tolist():
                if find(i) == find(j):
                    continue
                if sets is None or like.similar(len(np.intersect1d(sets[i], sets[j], assume_unique=True)), sizes[i] + sizes[j]):
                    root[find(j)] = find(i)
                    found.append((i, j))
    return found


def _compared(keyed: DataFrame, members: DataFrame, like: Likeness, buckets: int, by_points: bool = False) -> DataFrame:
    """Links between the classes of each family of ``members`` (``class``,
    ``row_key`` of a text in ``keyed``, ``n``, ``family``)."""
    block = POINTS_BLOCK if by_points else FAMILY_BLOCK
    blocks = members.groupBy("family").agg(
        F.ceil(F.sum("n") / block).cast("int").alias("blocks"), F.greatest(F.max("n") / 4, F.lit(64)).cast("int").alias("groups"))
    # A large family is compared block by block; small ones share a task.
    placed = members.select("class", "row_key", "family").join(blocks, "family").withColumn("block", F.pmod(F.hash("class"), F.col("blocks")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches, "text"):
            ngrams, at = _sets(chunk.column("text"), like.ngram)
            content = [ngrams[a:b] for a, b in zip(at, at[1:])]
            if by_points:  # a group holds four n-grams or so, never more than a byte counts
                content = [np.minimum(p, 255).astype(np.uint8) for p in _points(content, chunk.column("groups").to_numpy())]
            columns = [*(chunk.column(c) for c in ("class", "family", "blocks", "block")), pa.array(np.diff(at)), pa.array([c.tobytes() for c in content], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["class", "family", "blocks", "block", "n", "content"])

    def link(task: pa.Table) -> pa.Table:
        table = task.sort_by("family")
        family, block, name, sizes = (table.column(c).to_numpy() for c in ("family", "block", "class", "n"))
        content = [np.frombuffer(s, np.uint8 if by_points else np.uint64) for s in table.column("content").to_pylist()]
        edges = [0, *(np.flatnonzero(family[1:] != family[:-1]) + 1), len(family)]
        found = []
        for a, b in zip(edges, edges[1:]):
            inside = np.arange(b - a)
            first = block[a:b] == block[a:b].min()
            left, right = (inside, inside) if first.all() else (inside[first], inside[~first])
            sets = None if by_points else content[a:b]
            groups = np.full(b - a, np.clip(sizes[a:b].max() // 8, 16, 1024))
            points = np.stack(content[a:b] if by_points else _points(sets, groups)).astype(np.int32)
            found += [(name[a + i], name[a + j]) for i, j in _links(points, sizes[a:b], left, right, like, sets)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    # Merged, not broadcast while there are few: the plan is the same at every size.
    texts = keyed.select("row_key", "text").join(placed.hint("merge"), "row_key").select("text", "class", "family", "blocks", "block", "groups")
    gathered = texts.mapInArrow(gather, "class long, family long, blocks int, block int, n long, content binary")
    pool = F.when(F.col("blocks") > 1, F.col("family")).otherwise(F.pmod(F.hash("family"), F.lit(buckets)))
    tasks = gathered.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "class", "family", "block", "n", "content", pool.alias("pool"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return materialize(tasks.groupBy("pool", "i", "j").applyInArrow(link, "a long, b long"), "similar-classes")


def near_duplicates(docs: DataFrame, like: Likeness) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (hash of id and text),
    ``n_shingles``, ``component``, a number for all that are linked by any path
    of similar documents, and ``component_id``, the smallest ``doc_id`` of these.

    Words end at ASCII white space, A-Z in lower case.  A text of fewer words
    than an n-gram is one n-gram; one without words, or null, is linked with
    nothing.  Repeated rows are copies of each other; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"))

    widespread = spark.sparkContext.broadcast(_widespread(keyed.select("text"), like))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches, "text"):
            members, at = _sets(chunk.column("text"), like.ngram)
            columns = [chunk.column("doc_id"), chunk.column("row_key"), pa.array(np.diff(at)), pa.array(_set_keys(members, at).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "class"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches, "text"):
            members, at = _sets(chunk.column("text"), like.ngram)
            keys, owner = _group_keys(members, at, like, widespread.value)
            bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            keys, owner = keys[order], owner[order]
            classes = _set_keys(members, at)[owner >> 1] | (owner & 1).astype(np.uint64)
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            full = [(b, keys[i:j].astype(np.uint32).tobytes(), classes[i:j].tobytes()) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
            if full:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*full), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "keys", "classes"])

    described = materialize(keyed.mapInArrow(describe, "doc_id long, row_key long, n_shingles long, class long"), "ngram-sets")
    dealt = keyed.select("text").mapInArrow(deal, "bucket int, keys binary, classes binary")
    stars = dealt.groupBy("bucket").applyInArrow(_stars, "a long, b long")
    families = components(materialize(stars, "shared-groups")).select(
        F.col("node").bitwiseAND(F.lit(-2)).alias("class"), F.col("node").bitwiseAND(F.lit(1)).alias("guest"), F.col("component").alias("family"))

    classes = described.groupBy("class").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"))
    members = materialize(families.join(classes, "class"), "families")
    # Guests alone are compared in the family of their own band.
    totals = members.groupBy("family").agg(F.sum("n").alias("total"), F.min("guest").alias("all_guests")).where("all_guests = 0")
    hosted = members.join(totals, "family").select("class", "row_key", "n", "family", "total")
    large = hosted.where(F.col("total") > FAMILY_BLOCK)
    families = hosted.where(F.col("total") <= FAMILY_BLOCK).drop("total")
    if not large.isEmpty():
        split = components(_compared(keyed, large, like, buckets, by_points=True)).toDF("class", "family")
        families = families.unionByName(split.join(classes, "class"))
    links = _compared(keyed, families, like, buckets)

    joined = components(links).toDF("class", "component")
    ids = described.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    named = materialize(ids.join(joined, "class", "left").withColumn("component", F.coalesce("component", "class")), "components")
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_class = materialize(named.join(first, "component").select("class", "component", "component_id"), "components")
    alone = F.col("n_shingles") == 0
    return described.join(by_class, "class", "left").select(
        "doc_id", "row_key", "n_shingles", F.when(alone, F.col("row_key")).otherwise(F.col("component")).alias("component"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, like: Likeness) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest
    ``doc_id``.  Documents without words all stay."""
    found = near_duplicates(docs, like)
    chosen = found.groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("one")).select(F.col("one.row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", F.xxhash64(docs["doc_id"].cast("long"), docs["text"]))
    return keyed.join(chosen, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of ``folder`` that share 90 % of their word triples."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Likeness(ngram=3, percent=90)).drop("row_key", "component")
