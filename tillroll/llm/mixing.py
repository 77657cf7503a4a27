"""Mix sources to target weights by repeating or leaving out whole documents.

A source's target asks for each of its documents a fractional number of times.
Pivotal rounding makes those numbers whole: two documents with open fractions
meet, words move at random from one to the other until one fraction is 0 or 1,
and the other goes on to the next meeting. No words are lost on the way, so a
source ends within one document of its target, while each document's chance
stays its fraction. Buckets of documents are rounded in parallel; what they
leave open, one document each, meets in further levels of a tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code point order, null last, take the ``weights`` in turn and divide
    ``share`` times all words by them. No target exceeds ``max_repeats`` times
    its source; the excess goes to the other sources by weight. Returns
    ``(source, source_size, target)``.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(turn) - 1) % len(weights)))
    weighed = weighed.withColumn("most", F.col("source_size") * max_repeats)
    # The words for one unit of weight rise while sources are filled up, in
    # order of what they hold for their weight, and fall after the last one.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * share - filled) / rest
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def pivotal_round(fractions: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Fractions after pairwise meetings in the given order: all 0 or 1 but one
    at most. The sum of fraction times size is kept."""
    rounded = fractions.astype(float).tolist()
    mass, chance = sizes.tolist(), draws.tolist()
    held = None
    for i, p in enumerate(rounded):
        if p in (0.0, 1.0):
            continue
        if held is None:
            held = i
            continue
        q, a, b = rounded[held], mass[held], mass[i]
        up, down = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)
        if chance[i] * (up + down) < down:
            full = (1 - q) * a <= p * b
            rounded[held], rounded[i] = (1.0, p - up / b) if full else (q + up / a, 0.0)
        else:
            full = (1 - p) * b <= q * a
            rounded[held], rounded[i] = (q - down / a, 1.0) if full else (0.0, p + down / b)
        for j in (held, i):
            if rounded[j] < 1e-12 or rounded[j] > 1 - 1e-12:
                rounded[j] = float(round(rounded[j]))
        held = next((j for j in (i, held) if 0 < rounded[j] < 1), None)
    return np.array(rounded)


def _meeting(seed: str, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Rounds one bucket; the last level also draws what stays open."""

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        # Long documents meet first, so the one left open is likely a short one.
        group = group.sort_values(["size", "turn"], ascending=[False, True], kind="stable")
        name = f"{seed} {group['source'].iloc[0]!r} {group['bucket'].iloc[0]}"
        draws = np.random.default_rng(zlib.crc32(name.encode("utf-8", "surrogatepass"))).random(len(group) + 1)
        part, size = group["part"].to_numpy(float), group["size"].to_numpy(float)
        part = np.where(size > 0, part, draws[:-1] < part)
        part = pivotal_round(part, size, draws[:-1])
        if last:
            part = np.where((part > 0) & (part < 1), draws[-1] < part, part)
        return group.assign(part=part)

    return meet


def plan_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
    bucket_rows: int = 20_000,
) -> DataFrame:
    """How often each document enters the mix.

    Returns ``(id, source, size, source_size, target, copies)``: the document's
    words, its source's words and target, and a whole number of copies, at most
    ``max_repeats`` rounded up. Rows that share an id and a source are one
    document. Documents without words are drawn by their source's fraction. The
    same rows and ``seed`` give the same mix, however the rows are spread.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"))
    rows = staged(rows.groupBy("id", "source").agg(F.sum("size").alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = staged(source_targets(sizes.select("source", "source_size"), weights, share, max_repeats), "targets")
    buckets = max(1, -(-rows.count() // bucket_rows))

    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    order = F.xxhash64("id", F.lit(seed))
    same = rows["source"].eqNullSafe(targets["source"])
    planned = (
        rows.join(targets, same)
        .select("id", rows["source"], "size", "source_size", "target", order.alias("turn"), F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("part"))
        .withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    )
    done = []
    while True:
        last = buckets == 1
        met = staged(planned.groupBy("source", "bucket").applyInPandas(_meeting(f"{seed} {len(done)}", last), planned.schema), "copies")
        done.append(met.where("part in (0, 1)"))
        if last:
            break
        buckets = -(-buckets // 1000)
        planned = met.where("part not in (0, 1)").withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    rounded = done[0]
    for more in done[1:]:
        rounded = rounded.union(more)
    copies = (F.col("whole") + F.col("part")).cast("int").alias("copies")
    return rounded.select("id", "source", "size", "source_size", "target", copies)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``plan_copies``
    says, columns as they are. Rows without copies are gone."""
    plan = plan_copies(docs, id_col, text_col, source_col, **settings).where("copies > 0")
    same = docs[id_col].eqNullSafe(plan["id"]) & docs[source_col].eqNullSafe(plan["source"])
    row = F.struct(*[docs[c] for c in docs.columns])
    return docs.join(plan, same).select(F.explode(F.array_repeat(row, plan["copies"])).alias("row")).select("row.*")
