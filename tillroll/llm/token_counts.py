"""Token counts that are computed once per content and tokenizer version.

Counts are kept in a Parquet folder under two digests: one of the normalised
text, one of the tokenizer (its file, its library's version and how text is
normalised).  A run looks its texts up there, encodes each distinct missing
text once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.session import materialize, new_folder, path_exists

TOKEN_LIMIT = 2048
# Words whose counts a worker remembers, about 120 bytes each, before it starts afresh.
WORDS_KEPT = 1_500_000


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON file, as text.  ``drops_spaces``: it drops white
    space and never joins what stands on both sides of it.  Texts that differ
    only in the length of blanks then share a count, which is the sum over the
    words between them."""

    definition: str
    drops_spaces: bool = False

    @classmethod
    def read(cls, path: str, drops_spaces: bool = False) -> TokenizerFile:
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), drops_spaces)

    @property
    def version(self) -> str:
        return hashlib.sha256(f"{tokenizers.__version__}\n{self.drops_spaces}\n{self.definition}".encode()).hexdigest()

    def normalised(self, text: Column) -> Column:
        return F.regexp_replace(text, r"[ \t\r\n]+", " ") if self.drops_spaces else text

    @lru_cache(maxsize=1)  # kept by the worker from task to task
    def counter(self) -> Callable[[list[str]], list[int]]:
        """A function that counts the tokens of normalised texts."""
        encoder = tokenizers.Tokenizer.from_str(self.definition)
        encoder.no_truncation()
        encoder.no_padding()
        encode = lambda texts: [len(e) for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]
        known: dict[str, int] = {}

        def by_word(texts: list[str]) -> list[int]:
            split = [t.split(" ") for t in texts]
            if len(known) > WORDS_KEPT:
                known.clear()
            new = list(set().union(*split).difference(known))
            known.update(zip(new, encode(new)))
            return [sum(map(known.__getitem__, w)) for w in split]

        return by_word if self.drops_spaces else encode


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str) -> DataFrame:
    """One row per document: ``doc_id, n_bytes`` (UTF-8) and ``n_tokens`` as the
    library gives them for the whole text, without added special tokens.

    ``cache`` is the folder of stored counts, made on first use.  A null text
    is empty.  Repeated rows each get their row; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    content = tokenizer.normalised(text)
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(content, 256)).alias("digest"))
    texts = docs.select(F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("text")).dropDuplicates(["digest"])
    stored = f"{cache}/tokenizer={tokenizer.version}"
    if path_exists(spark, stored):
        # Two runs may have stored the same text.
        known = spark.read.schema("digest binary, n_tokens long").parquet(stored).dropDuplicates(["digest"])
        texts = texts.join(known, "digest", "left").withColumn("text", F.when(F.col("n_tokens").isNull(), F.col("text")))
    else:
        texts = texts.withColumn("n_tokens", F.lit(None).cast("long"))
    sent = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        count = sent.value.counter()
        for chunk in words.chunks(batches, "text"):
            counts = chunk.column("n_tokens").to_pylist()
            missing = [i for i, n in enumerate(counts) if n is None]
            texts = chunk.column("text").take(pa.array(missing, pa.int64())).to_pylist()
            for i, n in zip(missing, count(texts)):
                counts[i] = n
            new = [False] * len(counts)
            for i in missing:
                new[i] = True
            yield pa.RecordBatch.from_arrays([chunk.column("digest"), pa.array(counts, pa.int64()), pa.array(new, pa.bool_())], ["digest", "n_tokens", "new"])

    counted = materialize(texts.mapInArrow(encode, "digest binary, n_tokens long, new boolean"), "token-counts")
    counted.where("new").drop("new").write.mode("append").parquet(stored)
    return keyed.join(counted, "digest").select("doc_id", "n_bytes", "n_tokens")


def word_tokenizer(path: str | None = None) -> TokenizerFile:
    """The word-level BPE file at ``path``, by default the one in ``TOKENIZER_DIR``."""
    return TokenizerFile.read(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), drops_spaces=True)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of the documents in ``folder`` and whether they exceed
    ``TOKEN_LIMIT``.  ``tokenizer`` is the path for ``word_tokenizer``,
    ``cache`` defaults to a new folder."""
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), word_tokenizer(tokenizer), cache or new_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
