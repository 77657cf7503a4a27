"""Date parsing and period helpers.

Spark 4 runs in ANSI mode, where ``to_date`` and ``make_date`` raise on bad
input. Every helper here uses the ``try_`` forms or a guard, so dirty rows turn
into NULLs instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a date: space, tab, line feed,
# carriage return, form feed and vertical tab.
EDGE_SPACE_CHARS = " \t\n\r\f\u000b"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def strip_edges(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(EDGE_SPACE_CHARS))


def strict_iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` after trimming; NULL for anything else.

    Impossible calendar dates (``2023-02-30``), other layouts (``01/15/2024``),
    single-digit parts, empty strings and NULLs all give NULL. A cast reads dates
    several times faster than a date pattern, but takes other layouts as well,
    which the expression rules out.
    """
    text = strip_edges(col)
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def sale_day(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``MM/dd/yyyy`` after trimming; NULL for anything
    else, impossible dates included."""
    text = strip_edges(col)
    iso_text = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return F.coalesce(strict_iso_date(text), F.when(text.rlike(MONTH_FIRST_DATE), iso_text.try_cast("date")))


def first_of_month(year: Column | str, month: Column | str) -> Column:
    """First day of ``year``-``month`` as a DATE; NULL when either part is NULL or
    the month is outside 1-12."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.when(m.between(1, 12) & y.between(1, 9999), F.make_date(y, m, F.lit(1)))


def month_start_text(year: Column | str, month: Column | str) -> Column:
    """First day of the month as ``yyyy-MM-dd`` text, e.g. ``2024-03-01``."""
    return F.date_format(first_of_month(year, month), "yyyy-MM-dd")


def date_in_path(path: Column | str, key: str) -> Column:
    """Date taken from a ``key=yyyy-MM-dd`` folder in a path; NULL when absent."""
    p = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(p, rf"(?:^|/){key}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:/|$)", 1)
    return text.try_cast("date")
