"""Header contract and the raw-line union.

Every sheet must carry exactly the eight required headers, in any order.  A
sheet with a missing or extra header is rejected as a whole; the lines of the
accepted sheets, tagged with lineage, form the raw input of cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import broadcast_if_small, spread
from tillroll.sources.ledger import LEDGER_COLUMNS, REQUIRED_HEADERS

# Number of accepted sheets up to which the sheet filter is broadcast.
SHEET_BROADCAST_MAX_ROWS = 1_000_000


def schema_contract(sheet_headers: DataFrame, required: list[str] = REQUIRED_HEADERS) -> DataFrame:
    """One row per sheet: the required names it lacks, the names it should not
    have (both sorted; names compare exactly) and whether it is accepted."""
    req = F.array(*[F.lit(h) for h in required])
    sheets = sheet_headers.dropDuplicates(["source_file", "source_sheet"])
    return sheets.select(
        "source_file",
        "source_sheet",
        F.array_sort(F.array_except(req, F.col("header"))).alias("missing"),
        F.array_sort(F.array_except(F.col("header"), req)).alias("extra"),
    ).withColumn("accepted", (F.size("missing") == 0) & (F.size("extra") == 0))


def rejected_sheets(contract: DataFrame) -> DataFrame:
    """The sheets that fail the contract, naming file, sheet and columns."""
    return contract.where(~F.col("accepted")).select("source_file", "source_sheet", "missing", "extra")


def source_line_id(file: str = "source_file", sheet: str = "source_sheet", row: str = "source_row_number"):
    return F.concat_ws(":", F.col(file), F.col(sheet), F.col(row).cast("string"))


def raw_lines(invoice_lines: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Lines of accepted sheets with lineage and standard column names; the
    values stay untouched text."""
    accepted = (
        schema_contract(sheet_headers)
        .where("accepted")
        .select("source_file", "source_sheet")
    )
    lines = spread(invoice_lines).join(
        broadcast_if_small(accepted, SHEET_BROADCAST_MAX_ROWS),
        ["source_file", "source_sheet"],
        "left_semi",
    )
    return lines.select(
        source_line_id().alias("source_line_id"),
        "source_file",
        "source_sheet",
        "sheet_ordinal",
        "source_row_number",
        *[F.col(src).alias(dst) for src, dst in LEDGER_COLUMNS.items()],
    )


# SQL statement of the same result, for cross-checking in DuckDB.
SCHEMA_CONTRACT_SQL = """
SELECT source_file, source_sheet, missing, extra, len(missing) = 0 AND len(extra) = 0 AS accepted
FROM (
    SELECT source_file, source_sheet,
           list_sort(list_distinct(list_filter(req, lambda x: NOT list_contains(header, x)))) AS missing,
           list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(req, x)))) AS extra
    FROM (
        SELECT DISTINCT ON (source_file, source_sheet) source_file, source_sheet, header,
               ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country'] AS req
        FROM sheet_headers
    )
)
"""
