"""Shards by rendezvous hashing of stable record keys.

Every shard draws a number for a record from the hash of the record's key and
the shard's own number; the record goes to the shard with the best draw. A new
shard therefore takes only the records that it wins, and no record moves
between the others. A shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import unused

DRAW_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number (from 0) of the shard that wins ``key`` among ``weights``.

    Keys of value null all go to one shard. Weights must be above 0.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")
    draws = [
        F.struct(
            (
                -F.ln((F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 64 - DRAW_BITS) + 0.5) / float(1 << DRAW_BITS))
                / float(weight)
            ).alias("cost"),
            F.lit(shard).alias("shard"),
        )
        for shard, weight in enumerate(weights)
    ]
    return F.array_min(F.array(*draws))["shard"]


def with_slots(records: DataFrame, key_col: str, blocks: int = 256) -> DataFrame:
    """``records`` (without a ``slot``) with a column ``slot``: their place in their ``shard``, from
    0 without gaps.

    Places follow the hash of the key. The hashes are cut into ``blocks``
    ranges, so that a shard is numbered by many tasks; the places don't depend
    on how many. Rows that repeat a key get neighbouring places in any order.
    """
    order = F.xxhash64(F.col(key_col), F.lit("slot"))
    block = F.floor((order / 2.0**64 + 0.5) * blocks)
    sizes = records.select("shard", block.alias("block")).groupBy("shard", "block").count()
    ahead = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("shard").alias("of"), "block", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    at, place = unused(records, "block"), unused(records, "place")
    inside = Window.partitionBy("shard", at).orderBy(order, key_col)
    placed = records.withColumn(at, block).withColumn(place, F.row_number().over(inside) - 1)
    same = (placed["shard"] == starts["of"]) & (placed[at] == starts["block"])
    return placed.join(starts, same).select(*[placed[c] for c in records.columns], (starts["start"] + placed[place]).alias("slot"))


def assign_shards(docs: DataFrame, weights: Sequence[float], key_col: str = "doc_id") -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``, which replace columns
    of those names. Only the key and the weights decide the shard, so repeated
    rows stay together; an empty table stays empty."""
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    sharded = docs.select(*kept, rendezvous_shard(F.col(key_col), weights).alias("shard"))
    return with_slots(sharded, key_col).select(*kept, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` of Parquet files in slot order.
    Large shards are written by several tasks."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
