"""Catalog databases, external tables, partitions, views and materialized tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("tillroll.sinks.catalog")


def quote(name: str) -> str:
    """Back-quote each part of a (possibly qualified) table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")


def ensure_external_table(
    spark: SparkSession,
    table: str,
    columns_ddl: str,
    location: str,
    partition_cols: Sequence[str] = (),
) -> None:
    """Create an external Parquet table over ``location`` if it does not exist."""
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(table)} ({columns_ddl}) USING parquet{parts} LOCATION '{location}'"
    )


def register_partitions(spark: SparkSession, table: str) -> bool:
    """Register every partition folder of ``table`` and forget those that are
    gone; a failure only warns."""
    try:
        spark.sql(f"MSCK REPAIR TABLE {quote(table)} SYNC PARTITIONS")
        return True
    except Exception as err:  # registration is best effort; the data is already written
        log.warning("could not register partitions of %s: %s", table, err)
        return False


def partition_rows(spark: SparkSession, table: str, partition_cols: Sequence[str] = ("year", "month")) -> DataFrame:
    """One row per registered partition with the number of rows it holds."""
    listed = spark.sql(f"SHOW PARTITIONS {quote(table)}")
    spec = F.col("partition")
    parsed = listed.select(
        *[
            F.regexp_extract(spec, rf"(?:^|/){c}=([^/]*)", 1).try_cast("int").alias(c)
            for c in partition_cols
        ]
    )
    counts = spark.table(table).groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("rows"))
    return parsed.join(counts, list(partition_cols), "left").select(
        *partition_cols, F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def discover_table(
    spark: SparkSession,
    table: str,
    location: str,
    partition_cols: Sequence[str] = ("year", "month"),
) -> DataFrame:
    """Create or update ``table`` from the Parquet files under ``location``.

    The files' merged schema decides the definition. A new table is created
    with it; for an existing table, columns found in the files but not in the
    table are added after the data columns, and columns the files no longer
    have are only logged (never dropped). Returns the table's columns:
    ``position, column_name, data_type, is_partition``.
    """
    files_schema = spark.read.option("mergeSchema", "true").parquet(location).schema
    data_fields = [f for f in files_schema.fields if f.name not in partition_cols]
    part_fields = [f for f in files_schema.fields if f.name in partition_cols]
    if not spark.catalog.tableExists(table):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields + part_fields)
        ensure_external_table(spark, table, ddl, location, [f.name for f in part_fields])
    else:
        known = {c.name for c in spark.catalog.listColumns(table)}
        added = [f for f in data_fields if f.name not in known]
        if added:
            spark.sql(
                f"ALTER TABLE {quote(table)} ADD COLUMNS ("
                + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
                + ")"
            )
            log.info("added columns to %s: %s", table, [f.name for f in added])
        found = {f.name for f in files_schema.fields}
        removed = sorted(known - found)
        if removed:
            log.warning("columns of %s missing from its files (kept in the definition): %s", table, removed)
    register_partitions(spark, table)
    rows = [
        (i + 1, c.name, c.dataType, bool(c.isPartition))
        for i, c in enumerate(spark.catalog.listColumns(table))
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, is_partition boolean"
    )


def discover_text_table(spark: SparkSession, table: str, location: str, partition: str = "ingest_date") -> None:
    """Keep ``table`` over the text files in the ``<partition>=<date>`` folders of
    ``location``: a column ``value`` with one row per line, and the date.

    New folders become partitions. Partitions whose folder has vanished are
    only logged; they stay in the catalog.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(table)} (value STRING, {partition} DATE) USING text "
        f"OPTIONS (lineSep '\\n') PARTITIONED BY ({partition}) LOCATION '{location}'"
    )
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/{partition}=*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = {status.getPath().getName() for status in found}
    vanished = sorted({row[0] for row in spark.sql(f"SHOW PARTITIONS {quote(table)}").collect()} - folders)
    if vanished:
        log.warning("partitions of %s without a folder (kept in the catalog): %s", table, vanished)
    spark.sql(f"MSCK REPAIR TABLE {quote(table)} ADD PARTITIONS")


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the catalog view ``name``, which outlives the session."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {query}")


def materialize(df: DataFrame, table: str) -> None:
    """Store ``df`` as table ``table``, replacing the previous one."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
