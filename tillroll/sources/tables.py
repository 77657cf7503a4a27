"""Parquet tables stored one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Read table ``name``, one file or a folder of files, as a file stream:
    every Parquet file is one arrival."""
    # A file stream takes a single file only by a pattern that matches it.
    return spark.readStream.schema(schema).parquet(f"{table_path(data_dir, name)[:-1]}[t]")
