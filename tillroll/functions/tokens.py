"""Whitespace tokenization of raw grid lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a run of characters other than space, tab, carriage return or
# line feed. Extracting every match splits on runs of white space and ignores
# leading and trailing white space, however the columns were aligned.
TOKEN_PATTERN = r"[^ \t\r\n]+"
# A year token: exactly four digits.
YEAR_TOKEN_PATTERN = r"^[0-9]{4}$"


def whitespace_tokens(col: Column | str) -> Column:
    """ARRAY<STRING> of the line's tokens, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def is_year_line(tokens: Column, min_tokens: int = 13) -> Column:
    """A year line: at least ``min_tokens`` tokens and a four-digit first token."""
    return (F.size(tokens) >= min_tokens) & F.get(tokens, 0).rlike(YEAR_TOKEN_PATTERN)
