"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared storage and read back.

    Cuts the lineage: what follows can run several times, or lose executors,
    without repeating the work before it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two id columns, one row per undirected link. Returns
    ``(node, component)`` for each id that a link between different ids names;
    rows with a null id are ignored.

    Alternates two steps until nothing changes: every node hangs itself below
    its parent's smallest parent, then gathers its parents below the smallest
    of them. The number of rounds grows with the logarithm of the longest
    chain. Minima are combined before each shuffle, so an id with very many
    links costs no more than its links.
    """
    a, b = links.columns
    edges = staged(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        "links",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        parents = edges.groupBy("node").agg(F.min("component").alias("up"))
        hung = (
            edges.join(parents.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("up", "component").alias("component"))
            .distinct()
        )
        lowest = hung.groupBy("node").agg(F.min("component").alias("up"))
        gathered = hung.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "up"), F.struct(F.col("component").alias("node"), "up"))).alias("e")
        )
        edges = staged(
            gathered.select("e.node", F.col("e.up").alias("component")).where("node != component").distinct(), "links"
        )
    return edges


def _digest(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % 1_000_003)).first())
