"""Quality classifier: how surprising a text is to a model of trusted text.

The model is an interpolated modified Kneser-Ney model of character n-grams.
Its counts are spread over the cluster by n-gram and joined with the counts of
their contexts and shorter n-grams, which gives the probability of every n-gram
that occurs in the documents.  These are stored in order, in files of bounded size
that the scoring tasks read; each document is read once.  A document whose perplexity lies far above the usual range of
its language is rejected.

A few insults hardly change the perplexity of a text.  Words that mark toxic
texts are learnt from labelled documents, and one of them is enough to reject a
document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.session import broadcast_if_small, materialize, new_folder

ORDER = 5
# A character is kept in 12 bits: itself, or one of 2,048 classes beyond the first 2,048 code points.
CHAR_BITS = 12
# Probabilities in a file of the stored model, about, 12 bytes each.
FILE_NGRAMS = 1_000_000
# Chunks of texts that are scored with one reading of the model.
CHUNKS_SCORED = 12
# Chunks whose n-grams are counted together before they leave a task.
CHUNKS_TOGETHER = 32
# Short texts vary much: each counts as if it had so many more characters of its
# language's median.
PRIOR_CHARS = 300
# How far above its language's median a text may lie (log perplexity): so many
# times as far as the lower quartile lies below it, and this much at least.
MARGIN = 4
LEAST_MARGIN = 0.25
# How many words may be taken for marks of toxic texts by chance.
CHANCE_WORDS = 0.1

_WORD = re.compile(r"[^\W\d_]+")
_MASK = (1 << CHAR_BITS) - 1


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character (white space and digits unified),
    with blanks before a text's start, and the number of characters before each
    text."""
    whole = [" " * (ORDER - 1) + (t or "") for t in texts.to_pylist()]
    char = np.frombuffer("".join(whole).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    char = np.where(char < 2048, char, 2048 + (char * 0x9E3779B1 >> 7) % 2048)
    char[(char >= 9) & (char <= 13)] = 32
    char[(char >= 48) & (char <= 57)] = 48
    code = np.zeros_like(char)
    for back in reversed(range(ORDER)):
        code = code << CHAR_BITS | np.roll(char, back)
    sizes = np.array([len(w) for w in whole], np.int64)
    starts = np.cumsum(sizes) - sizes
    padding = (starts[:, None] + np.arange(ORDER - 1)).ravel()
    return np.delete(code, padding), np.concatenate([[0], np.cumsum(sizes - ORDER + 1)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams with how often they stand in trusted texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray]:
        code, count = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(code, kind="stable")
        code = code[order]
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[: len(code)])
        return code[first], np.add.reduceat(count[order], first) if len(first) else count

    def row(code: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(code), pa.array(count)], ["ngram", "n"])

    for chunk in words.chunks(batches, "text"):
        trusted = np.asarray(chunk.column("trusted"))
        for flag in (False, True):
            code, n = np.unique(_ngrams(chunk.column("text").filter(pa.array(trusted == flag)))[0], return_counts=True)
            held.append((code, n.astype(np.int64) * flag))
        if len(held) >= 2 * CHUNKS_TOGETHER:
            yield row(*summed())
            held = []
    if held:
        yield row(*summed())


def _discounts(counts: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney, from how many n-grams occur
    once to four times."""
    n = counts.agg(*(F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5))).first()
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) if n[i - 1] else i / 2 for i in (1, 2, 3)]


def _shorter(ngram: str, order: int) -> Column:
    """The n-gram without its first character."""
    return F.col(ngram).bitwiseAND((1 << CHAR_BITS * (order - 1)) - 1)


def _probabilities(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``ngram, p``: the probability of the last character of each ``wanted``
    n-gram after the others, by ``counts`` of n-grams of ``order``."""
    if order == 0:  # every character is as likely as any other
        return wanted.withColumn("p", F.lit(1 / (1 << CHAR_BITS)))
    d = _discounts(counts)
    discount = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
    context = F.shiftright("ngram", CHAR_BITS)
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(discount).alias("freed"))
    # A shorter n-gram counts once for each character that it follows.
    fewer = materialize(counts.groupBy(_shorter("ngram", order).alias("ngram")).agg(F.count("*").alias("n")), "ngram-counts")
    shorter = _probabilities(wanted.select(_shorter("ngram", order).alias("ngram")).distinct(), fewer, order - 1)
    joined = (wanted.join(counts, "ngram", "left").withColumns({"context": context, "shorter": _shorter("ngram", order)})
              .join(contexts, "context", "left").join(shorter.toDF("shorter", "p"), "shorter"))
    own = F.coalesce(F.greatest(F.col("n") - discount, F.lit(0)) / F.col("total"), F.lit(0.0))
    return materialize(joined.select("ngram", (own + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("p")).alias("p")), "ngram-probabilities")


def _distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word stands, and how many of these are toxic."""
    for batch in batches:
        texts: Counter[str] = Counter()
        toxic: Counter[str] = Counter()
        for text, flag in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found = _distinct_words(text)
            texts.update(found)
            if flag:
                toxic.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.string()), pa.array(texts.values(), pa.int64()), pa.array([toxic[w] for w in texts], pa.int64())], ["word", "n", "toxic"])


def toxic_words(docs: DataFrame, toxicity: DataFrame) -> frozenset[str]:
    """Words that stand mostly in toxic texts, and in more of them than chance
    explains, by documents whose ``toxic`` (0 or 1) is known.  Copies of a text
    count once."""
    known = toxicity.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(known), "doc_id").select("text", "toxic").distinct()
    counts = materialize(texts.mapInArrow(_count_words, "word string, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "words")
    distinct, usual = counts.agg(F.count("*"), F.sum("toxic") / F.sum("n")).first()
    if not usual or usual == 1:
        return frozenset()
    # Chernoff's bound on the chance that so many of n texts are toxic is exp(-n * divergence).
    share = F.col("toxic") / F.col("n")
    divergence = share * F.ln(share / usual) + F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - usual))).otherwise(0)
    marks = counts.where((share > max(0.5, usual)) & (F.col("n") * divergence > float(np.log(distinct / CHANCE_WORDS))))
    return frozenset(r.word for r in marks.select("word").collect())


def _store_model(chances: DataFrame) -> str:
    """A new folder with the surprise of every n-gram, a range of them in each file."""
    folder = new_folder(chances.sparkSession, "model")
    files = max(1, -(-chances.count() // FILE_NGRAMS))
    surprise = chances.select("ngram", (-F.ln("p")).cast("float").alias("surprise"))
    surprise.repartitionByRange(files, "ngram").sortWithinPartitions("ngram").write.parquet(folder)
    return folder


def _surprises(ngrams: np.ndarray, store: fs.FileSystem, files: list[str]) -> np.ndarray:
    """The surprise of each of ``ngrams``, which are in order and in the model."""
    found = np.zeros(len(ngrams), np.float32)
    for file in files:
        part = pq.read_table(file, filesystem=store)
        if len(part):
            known, surprise = (part.column(c).to_numpy() for c in ("ngram", "surprise"))
            here = slice(np.searchsorted(ngrams, known[0]), np.searchsorted(ngrams, known[-1], "right"))
            found[here] = surprise[np.searchsorted(known, ngrams[here])]
    return found


def _score(model: str, marks: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document the summed surprise of its characters, how many these
    are, and whether it has one of the words ``marks``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(model)
        files = [f.path for f in store.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet")]
        chunks = words.chunks(batches, "text")
        while together := list(islice(chunks, CHUNKS_SCORED)):
            coded = [_ngrams(chunk.column("text")) for chunk in together]
            ngrams = np.unique(np.concatenate([np.unique(code) for code, _ in coded]))
            surprise = _surprises(ngrams, store, files)
            for chunk, (code, at) in zip(together, coded):
                total = np.concatenate([[0.0], np.cumsum(surprise[np.searchsorted(ngrams, code)], dtype=np.float64)])
                toxic = [bool(marks.value) and not marks.value.isdisjoint(_distinct_words(t)) for t in chunk.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(chunk.column(c) for c in ("doc_id", "row_key", "lang")), pa.array(total[at[1:]] - total[at[:-1]]), pa.array(np.diff(at)), pa.array(toxic, pa.bool_())],
                    ["doc_id", "row_key", "lang", "surprise", "chars", "toxic"])

    return score


def rate(docs: DataFrame, trusted: DataFrame, toxicity: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (hash of id and text),
    ``lang``, ``chars``, ``perplexity`` per character; ``steadied``, which
    allows for short texts; ``limit``, the highest accepted ``steadied`` of its
    language, from quantiles of all its documents; and ``accepted``.

    ``trusted`` holds the ``doc_id`` of documents known to be good, from which
    the model is learnt.  ``toxicity`` (``doc_id, toxic``) tells of some
    documents whether they are toxic; a text with a word that marks these is not
    accepted, whatever its perplexity.  A null or empty text has no perplexity
    and is accepted, as is everything if nothing is trusted and no toxicity
    known.  A null language is a language.  Repeated rows each get their row; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("long"), "lang", "text", F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"))
    known_good = broadcast_if_small(trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True)))
    marked = keyed.join(known_good, "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    ngrams = materialize(marked.mapInArrow(_count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")), "ngrams")
    chances = _probabilities(ngrams.select("ngram"), ngrams.where("n > 0"))

    marks = frozenset() if toxicity is None else toxic_words(docs, toxicity)

    score = _score(_store_model(chances), spark.sparkContext.broadcast(marks))
    sums = materialize(keyed.mapInArrow(score, "doc_id long, row_key long, lang string, surprise double, chars long, toxic boolean"), "surprise")

    per_char = F.when(F.col("chars") > 0, F.col("surprise") / F.col("chars"))
    usual = sums.groupBy(F.coalesce("lang", F.lit("")).alias("language")).agg(*(F.percentile_approx(per_char, q, 10_000).alias(n) for n, q in (("median", 0.5), ("low", 0.25))))
    # One row per language; a table that is small, as it should be, isn't shuffled
    # for, which would bring all documents of a language together.
    usual = broadcast_if_small(materialize(usual, "languages"))
    limit = F.col("median") + F.greatest(MARGIN * (F.col("median") - F.col("low")), F.lit(LEAST_MARGIN))
    steadied = (F.col("surprise") + PRIOR_CHARS * F.col("median")) / (F.col("chars") + PRIOR_CHARS)
    judged = sums.join(usual, F.coalesce("lang", F.lit("")) == F.col("language"))
    return judged.select(
        "doc_id", "row_key", "lang", "chars", F.exp(per_char).alias("perplexity"), F.exp(steadied).alias("steadied"),
        F.exp(limit).alias("limit"), (~F.col("toxic") & F.coalesce(steadied <= limit, F.lit(True))).alias("accepted"))


def keep_accepted(docs: DataFrame, trusted: DataFrame, toxicity: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rejected documents."""
    rejected = rate(docs, trusted, toxicity).where(~F.col("accepted")).select("row_key").distinct()
    # Merged at every size: the rejected documents grow with the input.
    return docs.join(rejected.hint("merge"), F.xxhash64(docs["doc_id"].cast("long"), docs["text"]) == F.col("row_key"), "left_anti")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The documents that are labelled good and never bad or toxic."""
    return labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rates the documents of ``folder`` by those that are labelled good or toxic."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return rate(documents, trusted_documents(labels), labels).drop("row_key")
