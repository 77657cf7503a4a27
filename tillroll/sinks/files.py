"""File sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet_replace(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset (Snappy)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ("year", "month"),
    replace_only_written_partitions: bool = False,
    tasks_per_partition: int = 1,
) -> None:
    """Write Snappy Parquet partitioned by ``partition_cols``.

    Rows are first hash-partitioned on the same columns, so each output
    partition is written by one task and lands as one file instead of one per
    task. Where a partition is too large for that, ``tasks_per_partition``
    spreads its rows over several. The task count is the session's shuffle partition setting, given
    explicitly so adaptive execution does not merge a small result into one
    task that would then create every partition folder alone. By default the
    whole dataset is replaced; with ``replace_only_written_partitions`` only
    partitions present in ``df`` are.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = [F.pmod(F.xxhash64(*df.columns), F.lit(tasks_per_partition))] if tasks_per_partition > 1 else []
    writer = (
        df.repartition(tasks, *partition_cols, *share)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .option("partitionOverwriteMode", "dynamic" if replace_only_written_partitions else "static")
        .partitionBy(*partition_cols)
    )
    writer.parquet(path)


def land_text(lines: DataFrame, root: str, by: Sequence[str] = ("ingest_date", "category")) -> None:
    """Write ``value`` lines as text partitioned by ``by``, replacing only the
    partitions being landed.

    Lines keep their order: rows are range-partitioned on the partition
    columns, path and line number and sorted within each task, so a partition
    is written as one or more part files whose names follow line order. A very
    large file is split across tasks instead of landing on one.
    """
    order = [*by, "path", "line_number"]
    (
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*by, "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy(*by)
        .text(root)
    )
