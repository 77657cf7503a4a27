"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits. Candidate pairs come from a pigeonring filter: the bits form
a ring of segments, and a pair within the limit has a segment from which every
chain of ``n`` consecutive segments holds at most ``n / segments`` of the
allowed differences. The chains that may hold none become the join key; the
longer ones prune the joined pairs before the full comparison.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import connected_components, staged, unused

BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is
    set when more than half of the shingles' XXH64 hashes (seed 42) set it;
    repeated shingles count each time. A text with fewer words than a shingle
    is one shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start : min(start + HASHES_AT_ONCE, total) + size - 1]
        shingles = zip(*(part[i:] for i in range(size)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with their SimHash in a new column ``fingerprint`` (bigint)."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", hashed(F.col(text_col)))


def _turned(bits: Column, left: int) -> Column:
    if not left:
        return bits
    return F.shiftleft(bits, left).bitwiseOR(F.shiftrightunsigned(bits, BITS - left))


def _mask(first_bits: int) -> Column:
    """The highest ``first_bits`` bits, as a signed literal."""
    value = ((1 << first_bits) - 1) << (BITS - first_bits)
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value)


def fingerprint_links(prints: DataFrame, max_bits: int = 2, segments: int = 7, large_block: int = 1000) -> DataFrame:
    """Links between fingerprints at most ``max_bits`` (an even number) apart.

    ``prints`` has distinct ``fingerprint`` values with an ``id`` each. Returns
    pairs ``(a, b)`` of ids that connect exactly the fingerprints which links
    within the limit connect.

    Fingerprints that share an exact chain of segments form a block. Pairs are
    compared within blocks of up to ``large_block`` fingerprints. A larger
    block, as near copies by the thousand make, is linked without pairs: two
    fingerprints are within the limit exactly when some value lies within half
    the limit of both, so each lists those values and joins the others there.
    """
    if max_bits < 2 or max_bits % 2:
        raise ValueError("max_bits must be 2 or a larger even number")
    edges = [BITS * i // segments for i in range(2 * segments + 1)]
    exact = -(-segments // max_bits) - 1
    if exact < 1:
        raise ValueError("segments must exceed max_bits")
    turned = F.array(*[
        F.struct(
            F.lit(i).alias("start"),
            _turned(F.col("fingerprint"), edges[i]).bitwiseAND(_mask(edges[i + exact] - edges[i])).alias("chain"),
        )
        for i in range(segments)
    ])
    chains = prints.select("id", "fingerprint", F.inline(turned))
    large = chains.groupBy("start", "chain").count().where(F.col("count") > large_block).select("start", "chain")

    small = chains.join(large, ["start", "chain"], "left_anti")
    apart = F.col("fingerprint").bitwiseXOR(F.col("other"))
    budgets = F.lit(False)
    for i in range(segments):
        kept = F.lit(True)
        for n in range(exact + 1, segments):
            chain = _turned(apart, edges[i]).bitwiseAND(_mask(edges[i + n] - edges[i]))
            kept = kept & (F.bit_count(chain) <= n * max_bits // segments)
        budgets = budgets | ((F.col("start") == i) & kept)
    pairs = (
        small.join(small.select("start", "chain", F.col("id").alias("b"), F.col("fingerprint").alias("other")), ["start", "chain"])
        .where((F.col("id") < F.col("b")) & budgets & (F.bit_count(apart) <= max_bits))
        .select(F.col("id").alias("a"), "b")
    )

    flips = [sum(1 << i for i in c) for n in range(max_bits // 2 + 1) for c in combinations(range(BITS), n)]
    flips = F.array(*[F.lit(f - (1 << BITS) if f >> (BITS - 1) else f) for f in flips])
    near = (
        chains.join(large, ["start", "chain"], "left_semi")
        .select("id", "fingerprint")
        .distinct()
        .select("id", F.explode(flips).alias("flip"), "fingerprint")
        .select("id", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
    )
    meeting = near.groupBy("between").agg(F.min("id").alias("b"))
    met = near.join(meeting, "between").where(F.col("id") != F.col("b")).select(F.col("id").alias("a"), "b")
    return pairs.union(met).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group of near copies that each document belongs to.

    Returns ``(id_col, fingerprint, component_id)`` with one row per input row;
    ``component_id`` is the smallest id reachable over links, its own included.
    Other columns are ignored. Texts without words all have fingerprint 0 and
    are linked like any others; ids may repeat; a null id never names a group,
    and a group of null ids alone has none. An empty table gives an empty one.
    """
    hashed = with_fingerprint(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text", shingle_words)
    hashed = staged(hashed.select(id_col, "fingerprint"), "fingerprints")
    prints = staged(hashed.groupBy("fingerprint").agg(F.min(id_col).alias("id")), "prints")
    # Fingerprints are the nodes: ids may repeat, so they can't name one.
    named = prints.select("fingerprint", F.col("fingerprint").alias("id"))
    groups = connected_components(fingerprint_links(named, max_bits))
    grouped = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "group", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    labels = grouped.join(smallest, "group").select("fingerprint", "component_id")
    return hashed.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Columns stay as they are. Of rows that repeat that id, one is kept, and so is
    one of a group whose ids are all null. Rows are stored with a number first,
    which tells them apart.
    """
    number = unused(docs, "row_number")
    numbered = staged(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(number).alias("number"))
    groups = near_duplicate_groups(numbered.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle_words, max_bits)
    # Numbers are compared, as a null id makes no two rows equal.
    copies = groups.where(F.col("row.number") != F.col("component_id.number")).select(F.col("row.number").alias(number))
    return numbered.join(copies, number, "left_anti").select(*[numbered[c] for c in docs.columns])
