"""Parsing raw monthly grid lines into wide year rows and long monthly rows.

A grid file holds one series: title lines, a ``YEAR JAN ... DEC`` header, one
line per year with up to twelve monthly figures, then a seasonal-factors block
and footnotes. Columns may be aligned with runs of spaces, tabs or single
spaces. The operators here work line by line (no shuffle); only the caller's
aggregations shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import decimal_or_null
from tillroll.functions.tokens import is_year_line, whitespace_tokens
from tillroll.operators.common import keep_where

# Folder of the published snapshots inside the raw area.
DEFAULT_ROOT = "raw/mrts"

# Months on a year line.
MONTHS = 12


@dataclass(frozen=True)
class Bounds:
    """What counts as a usable monthly figure: a year within ``first_year`` to
    ``last_year`` (inclusive) and sales (millions of dollars) strictly between
    ``min_sales`` and ``max_sales``. The sales bounds are what tell monthly
    figures from seasonal factors near 1.0."""

    first_year: int = 1992
    last_year: int = 2030
    min_sales: float = 1000.0
    max_sales: float = 10_000_000.0


DEFAULT_BOUNDS = Bounds()


def grid_file_pattern(root: str = DEFAULT_ROOT) -> str:
    """Regex of a grid file path: ``<root>/ingest_date=D/NAME.csv|txt``, directly
    in the snapshot folder. Sibling roots such as ``<root>_staging`` and other
    extensions do not match."""
    return "^" + re.escape(root.rstrip("/")) + r"/ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.(csv|txt)$"


def with_grid_file(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Keep lines of grid files and label them with ``ingest_date`` (from the
    folder), ``category`` (the file stem, case kept) and ``extension``."""
    pattern = grid_file_pattern(root)
    return (
        lines.filter(F.col("path").rlike(pattern))
        .withColumn("ingest_date", F.try_to_date(F.regexp_extract("path", pattern, 1), "yyyy-MM-dd"))
        .withColumn("category", F.regexp_extract("path", pattern, 2))
        .withColumn("extension", F.regexp_extract("path", pattern, 3))
    )


def snapshot_folders(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """``ingest_date`` of every snapshot folder, whatever files it holds."""
    pattern = "^" + re.escape(root.rstrip("/")) + "/ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
    date = F.try_to_date(F.regexp_extract("path", pattern, 1), "yyyy-MM-dd")
    return lines.where(F.col("path").rlike(pattern)).select(date.alias("ingest_date")).where("ingest_date IS NOT NULL").distinct()


def discover_files(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """One row per grid file: ``path, ingest_date, category, extension``."""
    return (
        with_grid_file(lines.select("path"), root)
        .groupBy("path")
        .agg(F.first("ingest_date").alias("ingest_date"), F.first("category").alias("category"),
             F.first("extension").alias("extension"))
    )


def year_lines(
    lines: DataFrame, root: str = DEFAULT_ROOT, min_tokens: int = 13, with_line_number: bool = True
) -> DataFrame:
    """Year lines of grid files with their tokens.

    A year line has at least ``min_tokens`` whitespace-separated tokens and a
    first token of exactly four digits. Full years need 13 tokens (year plus
    twelve months); ``min_tokens=2`` also admits unfinished years. Callers
    that do not need line numbers leave them out, so the scan skips the column.
    """
    files = with_grid_file(lines, root).withColumn("tokens", whitespace_tokens("value"))
    columns = ("path", "line_number", "ingest_date", "category", "tokens")
    if not with_line_number:
        columns = tuple(c for c in columns if c != "line_number")
    return keep_where(files, is_year_line(F.col("tokens"), min_tokens), columns)


def month_tokens(tokens: Column) -> Column:
    """Tokens 2-13 (months 1-12); tokens after the twelfth month are ignored."""
    return F.slice(tokens, 2, MONTHS)


def wide_rows(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """One row per year line: the year token and the twelve month tokens as text."""
    return year_lines(lines, root).select(
        "path",
        "line_number",
        F.get(F.col("tokens"), 0).alias("year_token"),
        month_tokens(F.col("tokens")).alias("month_tokens"),
    )


def unpivot_months(
    lines: DataFrame, root: str = DEFAULT_ROOT, min_tokens: int = 13, with_line_number: bool = True
) -> DataFrame:
    """One row per month cell of each year line, before any value or range filter:
    ``path, line_number, ingest_date, category, year, month, token, sales``
    (without ``line_number`` when ``with_line_number`` is False).

    ``sales`` is NULL when the token is not a plain decimal number.
    """
    line_columns = ["line_number"] if with_line_number else []
    rows = year_lines(lines, root, min_tokens, with_line_number).select(
        "path",
        *line_columns,
        "ingest_date",
        "category",
        F.get(F.col("tokens"), 0).try_cast("int").alias("year"),
        F.posexplode(month_tokens(F.col("tokens"))).alias("pos", "token"),
    )
    return rows.select(
        "path",
        *line_columns,
        "ingest_date",
        "category",
        "year",
        (F.col("pos") + 1).cast("int").alias("month"),
        "token",
        decimal_or_null("token").alias("sales"),
    )


def is_candidate(year: Column, sales: Column, bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """A usable monthly figure: a number, a year in range and sales strictly
    inside the bounds."""
    return (
        sales.isNotNull()
        & year.between(bounds.first_year, bounds.last_year)
        & (sales > bounds.min_sales)
        & (sales < bounds.max_sales)
    )


def candidates(
    lines: DataFrame, root: str = DEFAULT_ROOT, min_tokens: int = 13, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Usable monthly figures from every snapshot, nothing deduplicated."""
    cells = unpivot_months(lines, root, min_tokens, with_line_number=False)
    return keep_where(
        cells,
        is_candidate(F.col("year"), F.col("sales"), bounds),
        ("path", "ingest_date", "category", "year", "month", "sales"),
    )


def cell_rejects(lines: DataFrame, root: str = DEFAULT_ROOT, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Month cells of year lines that are not candidates, with the reason."""
    cells = unpivot_months(lines, root)
    sales = F.col("sales")
    reason = (
        F.when(sales.isNull(), "not_a_number")
        .when(~F.col("year").between(bounds.first_year, bounds.last_year), "year_out_of_range")
        .when(~((sales > bounds.min_sales) & (sales < bounds.max_sales)), "sales_out_of_range")
    )
    return keep_where(
        cells.withColumn("reason", reason), F.col("reason").isNotNull(), ("path", "line_number", "month", "token", "reason")
    )


def parsed_lines(
    lines: DataFrame, root: str = DEFAULT_ROOT, bounds: Bounds = DEFAULT_BOUNDS, min_tokens: int = 13
) -> DataFrame:
    """One row per line of the grid files: ``path, ingest_date, category`` and its
    usable ``figures`` (``year, month, sales``), null unless it is a year line.

    Stored, these rows give both the audit and the candidates without parsing
    the text again.
    """
    files = with_grid_file(lines, root).withColumn("tokens", whitespace_tokens("value"))
    year = F.get(F.col("tokens"), 0).try_cast("int")

    def figure(token: Column, place: Column) -> Column:
        return F.struct(year.alias("year"), (place + 1).alias("month"), decimal_or_null(token).alias("sales"))

    months = F.transform(month_tokens(F.col("tokens")), figure)
    usable = F.filter(months, lambda f: is_candidate(f["year"], f["sales"], bounds))
    figures = F.when(is_year_line(F.col("tokens"), min_tokens), usable)
    return files.select("path", "ingest_date", "category", figures.alias("figures"))


def parsed_candidates(parsed: DataFrame) -> DataFrame:
    """The usable monthly figures of :func:`parsed_lines`."""
    return parsed.select("path", "ingest_date", "category", F.inline("figures"))


def parsed_file_counts(parsed: DataFrame) -> DataFrame:
    """Per grid file of :func:`parsed_lines`: its year lines and candidate
    monthly rows (before deduplication)."""
    return parsed.groupBy("path").agg(
        F.first("ingest_date").alias("ingest_date"),
        F.first("category").alias("category"),
        F.count("figures").alias("year_lines"),
        F.coalesce(F.sum(F.when(F.col("figures").isNotNull(), F.size("figures"))), F.lit(0)).cast("long").alias("candidate_rows"),
    )


def file_counts(
    lines: DataFrame, root: str = DEFAULT_ROOT, bounds: Bounds = DEFAULT_BOUNDS, min_tokens: int = 13
) -> DataFrame:
    """Per grid file: year lines of at least ``min_tokens`` tokens and candidate
    monthly rows, in a single pass."""
    return parsed_file_counts(parsed_lines(lines, root, bounds, min_tokens))
