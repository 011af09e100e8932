"""Column expressions that tidy identifiers and free text.

Spreadsheet cells arrive with tabs, no-break spaces and other Unicode white
space around them.  Spark's ``trim`` only removes ASCII spaces, so stripping
uses ``btrim`` with an explicit set of white-space characters, and inner runs
are collapsed with a plain character class (no Unicode-mode regular
expression, which is several times slower on long text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters treated as white space, in code-point order: the Unicode white
# space characters plus the information separators U+001C-U+001F (the set
# Python's str.strip removes).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACES = " " * len(WHITESPACE)
_OTHER_SPACE = [ch for ch in WHITESPACE if ch != " "]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space at both ends, Unicode spaces included.

    Plain spaces are trimmed first (cheap, as long as no set of characters is
    given); the full white-space set is only searched when an end character is
    still white space."""
    spaced = F.trim(_col(c))
    ends = [F.substring(spaced, 1, 1), F.substring(spaced, -1, 1)]
    exotic = ends[0].isin(*_OTHER_SPACE) | ends[1].isin(*_OTHER_SPACE)
    return F.when(exotic, F.btrim(spaced, F.lit(WHITESPACE))).otherwise(spaced)


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def normalize_identifier(c: Column | str, uppercase: bool = True) -> Column:
    """Strip, drop a trailing ``.0…`` left by spreadsheet number cells,
    turn empty into null and optionally upper-case."""
    stripped = strip(c)
    # Only values ending in 0 with a dot can carry the suffix; the regular
    # expression runs on those alone.
    value = F.when(
        stripped.endswith("0") & stripped.contains("."), F.regexp_replace(stripped, r"\.0+$", "")
    ).otherwise(stripped)
    value = empty_to_null(value)
    return F.upper(value) if uppercase else value


def _plain_spaces(c: Column) -> Column:
    """Every white-space character as a plain space.  Printable ASCII text, which
    most is, has no other and skips the search character by character."""
    return F.when(c.rlike("[^ -~]"), F.translate(c, WHITESPACE, _SPACES)).otherwise(c)


def normalize_text(c: Column | str, uppercase: bool = False) -> Column:
    """Strip, collapse inner white-space runs to one space, empty to null.

    Every white-space character is first mapped to a plain space
    (``translate``), so collapsing is a search for two spaces, and the
    regular expression runs only on the few values that have a run."""
    spaced = _plain_spaces(_col(c))
    collapsed = F.when(F.instr(spaced, "  ") > 0, F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)
    value = empty_to_null(F.trim(collapsed))
    return F.upper(value) if uppercase else value


def profile_value(c: Column | str, uppercase: bool = False) -> Column:
    """Lighter tidying used by profiling: strip only (and upper-case), so
    ``.0`` suffixes and empty strings survive."""
    value = strip(c)
    return F.upper(value) if uppercase else value


# ---- step-wise forms over named columns -----------------------------------------
#
# Each step is one projection that refers to the previous step's columns by
# name, so no sub-expression is copied into a large expression tree (Spark
# keeps steps apart when merging them would repeat expensive work).


def strip_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """:func:`strip` applied to ``cols`` in two projections."""
    df = df.withColumns({c: F.trim(F.col(c)) for c in cols})

    def finish(c: str) -> Column:
        x = F.col(c)
        exotic = F.substring(x, 1, 1).isin(*_OTHER_SPACE) | F.substring(x, -1, 1).isin(*_OTHER_SPACE)
        return F.when(exotic, F.btrim(x, F.lit(WHITESPACE))).otherwise(x)

    return df.withColumns({c: finish(c) for c in cols})


def normalize_identifier_columns(df: DataFrame, cols: dict[str, bool]) -> DataFrame:
    """:func:`normalize_identifier` for each column of ``cols`` (name ->
    upper-case?), as a sequence of small projections."""
    names = list(cols)
    df = strip_columns(df, names)

    def drop_suffix(c: str) -> Column:
        x = F.col(c)
        return F.when(x.endswith("0") & x.contains("."), F.regexp_replace(x, r"\.0+$", "")).otherwise(x)

    df = df.withColumns({c: drop_suffix(c) for c in names})
    return df.withColumns(
        {c: (F.upper(F.nullif(F.col(c), F.lit(""))) if up else F.nullif(F.col(c), F.lit(""))) for c, up in cols.items()}
    )


def normalize_text_columns(df: DataFrame, cols: dict[str, bool]) -> DataFrame:
    """:func:`normalize_text` for each column of ``cols`` (name ->
    upper-case?), as a sequence of small projections."""
    names = list(cols)
    df = df.withColumns({c: _plain_spaces(F.col(c)) for c in names})
    df = df.withColumns(
        {
            c: F.when(F.instr(F.col(c), "  ") > 0, F.regexp_replace(F.col(c), " {2,}", " ")).otherwise(F.col(c))
            for c in names
        }
    )
    df = df.withColumns({c: F.trim(F.col(c)) for c in names})
    return df.withColumns(
        {c: (F.upper(F.nullif(F.col(c), F.lit(""))) if up else F.nullif(F.col(c), F.lit(""))) for c, up in cols.items()}
    )
