"""Numeric parsing and growth-rate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
# Thousands separators ("12,345"), footnote marks ("(S)", "(NA)") and words do
# not match, so they read as NULL.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def decimal_or_null(col: Column | str) -> Column:
    """The text read as a DOUBLE when it is a plain decimal number, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def round_half_away(col: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark's ``round`` on a DOUBLE rounds the value's shortest decimal form with
    HALF_UP, which is "away from zero" for both signs.
    """
    return F.round(col, scale)


def growth_pct(current: Column | str, prior: Column | str, scale: int = 2) -> Column:
    """``100 * (current - prior) / prior`` rounded; NULL for a NULL or zero base."""
    cur = F.col(current) if isinstance(current, str) else current
    base = F.col(prior) if isinstance(prior, str) else prior
    return round_half_away(F.try_divide(F.lit(100.0) * (cur - base), F.nullif(base, F.lit(0.0))), scale)


# Below this, a figure's part down to 1e-10 is summed as a decimal.
DECIMAL_LIMIT = 1e15


def exact_sum(col: Column | str) -> Column:
    """Sum of a DOUBLE money column, returned as DOUBLE (NULL when every value is
    NULL), without the error that piles up when doubles are added one by one.

    Each value is its decimal part down to 1e-10, which is summed exactly
    whatever the order, and what that leaves over, which is tiny except for
    values too large for a decimal.
    """
    c = F.col(col) if isinstance(col, str) else col
    part = F.when(F.abs(c) < DECIMAL_LIMIT, c).otherwise(F.lit(0.0)).cast("decimal(27,10)")
    return F.sum(part).cast("double") + F.sum(c - part.cast("double"))
