"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from tillroll.functions.dates import first_of_month, month_start_text, strict_iso_date
from tillroll.functions.numbers import decimal_or_null, growth_pct, round_half_away
from tillroll.functions.tokens import TOKEN_PATTERN, whitespace_tokens

__all__ = [
    "TOKEN_PATTERN",
    "decimal_or_null",
    "first_of_month",
    "growth_pct",
    "month_start_text",
    "round_half_away",
    "strict_iso_date",
    "whitespace_tokens",
]
