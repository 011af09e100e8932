"""Chat formatting: conversations become training text that reads back exactly.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``.  Content that the
parser would not return unchanged is escaped: every ``<|`` in it gets a
backslash (``<\\|``), every ``<\\|`` one more, and so on, which is undone on
reading.  The finished conversation is parsed again and compared with its
source; a difference stops the job.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# A line break inside a role; escaped content never holds this string.
ROLE_BREAK = "<|br|>"


def escape(content: Column) -> Column:
    """``content`` without control strings; ``unescape`` restores it."""
    return F.regexp_replace(content, r"<(\\*)\|", r"<\\$1|")


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<\\(\\*)\|", "<$1|")


def _reads_back(content: Column) -> Column:
    """Whether the parser returns ``content`` unchanged when written as it is."""
    return ~F.contains(content, F.lit("<|")) & (unescape(content) == content)


def _write(content: Column) -> Column:
    return F.when(_reads_back(content), content).otherwise(escape(content))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, ``array<struct<role, text>>``."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(TURN_START) + 1)), "\n", 1)
        text = F.substr(piece, F.lit(len(TURN_START) + 2) + F.length(role))
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans``, the
    stretches (code points, end exclusive) that ``loss_role`` wrote.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are ordered by ``turn``, ties by role and text; repeated rows stay.
    A null role or text is empty, rows without ``conv_id`` form one
    conversation, and a null ``turn`` comes first.  No rows give no rows.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = source.withColumns({
        "head": F.concat(F.lit(TURN_START), F.replace(_write(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n")),
        "body": _write(F.col("text")),
    })
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = written.withColumns({
        "at": F.row_number().over(order),
        "turn_end": F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(so_far),
    }).withColumn("end", F.col("turn_end") - len(TURN_END))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "role", "text", F.concat("head", "body", F.lit(TURN_END)).alias("piece")))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == loss_role, span))).alias("loss_spans"),
    ).withColumn("formatted", F.array_join(F.transform("turns", lambda t: t["piece"]), ""))
    same = parse(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not read back")))
    return whole.select("conv_id", checked.alias("formatted"), "loss_spans")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text alone:
    turn count, a hash of all turns, and length and hash of the text under the
    loss mask with its escapes undone."""
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumns({"turns": parse(F.col("formatted")), "loss": loss}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
