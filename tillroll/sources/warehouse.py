"""Warehouse tables over JDBC (an external database reached by URL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_options(url: str, table: str, properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> dict[str, str]:
    """Options of a read of ``table``; ``properties`` win over the others."""
    return {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **(properties or {})}


def split_options(key: str, lowest: object, highest: object, partitions: int) -> dict[str, str]:
    """Options that read a table by ranges of ``key`` (a number, date or
    timestamp) in parallel. Rows outside the bounds, and those without a key,
    are read too, by the first and last range. Without bounds, as in an empty
    table, one task reads."""
    if lowest is None or highest is None or lowest == highest:
        return {}
    # The last bound is exclusive when ranges are cut, and whole numbers can't be cut finer than 1.
    most = int(highest - lowest) + 1 if isinstance(lowest, int) else partitions
    return {
        "partitionColumn": key,
        "lowerBound": str(lowest),
        "upperBound": str(highest),
        "numPartitions": str(max(1, min(partitions, most))),
    }


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_by: str | None = None,
    partitions: int = 16,
    bounds: tuple | None = None,
) -> DataFrame:
    """Read a warehouse table, with ``split_by`` in ``partitions`` parallel range
    queries on that key. Its ``bounds`` are asked from the database first, which
    answers from an index or its statistics where it has them."""
    options = read_options(url, table, properties)
    if split_by:
        if bounds is None:
            asked = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) AS bounds"
            bounds = tuple(spark.read.format("jdbc").options(**options | {"dbtable": asked}).load().first())
        options |= split_options(split_by, *bounds, partitions)
    return spark.read.format("jdbc").options(**options).load()


def load_warehouse_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000
) -> None:
    """Full refresh of a warehouse table: empty it (keeping its definition) and
    insert ``df``. Validate and stage ``df`` first; the database empties the
    table as part of the write."""
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
