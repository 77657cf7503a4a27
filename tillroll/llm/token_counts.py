"""Token totals for every context limit from one exact histogram of lengths."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Split pattern that the byte-level rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The pattern's white space, and runs of it too long for the encoder's matcher.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(f"{SPACE}{{10000,}}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Length of ``text`` in tokens. A long run of white space is one piece for
    the pattern, but for its last character if a word follows; it is encoded as
    that piece directly."""
    total = start = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def token_lengths(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``n_tokens``: the text's length in tokens.

    ``ranks_file`` is a byte-level vocabulary in rank form, read on the driver
    and sent to the tasks. Null and empty texts have 0 tokens.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("bigint")
    def encoded(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([count_tokens(encoding, t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", encoded(F.col(text_col)))


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """What each context limit costs, one row per length that occurs.

    ``context_limit``: the length; ``documents``: documents of exactly that
    length; ``documents_over``: longer ones; ``tokens_over``: all their tokens;
    ``truncated_tokens``: tokens of the whole table when every document is cut
    at the limit; ``total_tokens``: without a cut; ``share_within``: part of the
    documents that fit, so the first row at or above a share is that quantile.
    Any other limit has the figures of the next lower row, plus its distance
    times ``documents_over``. The table has at most as many rows as the longest
    document has tokens.
    """
    counts = lengths.groupBy(F.col(length_col).alias("context_limit")).agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.col("context_limit").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    tokens = F.col("context_limit") * F.col("documents")
    return (
        counts.withColumns({
            "documents_over": F.coalesce(F.sum("documents").over(longer), F.lit(0)),
            "tokens_over": F.coalesce(F.sum(tokens).over(longer), F.lit(0)),
            "total_tokens": F.sum(tokens).over(every),
            "_all": F.sum("documents").over(every),
        })
        .withColumn("truncated_tokens", F.col("total_tokens") - F.col("tokens_over") + F.col("context_limit") * F.col("documents_over"))
        .withColumn("share_within", 1 - F.col("documents_over") / F.col("_all"))
        .select("context_limit", "documents", "documents_over", "tokens_over", "truncated_tokens", "total_tokens", "share_within")
    )


def default_ranks_file() -> str:
    """The English byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
