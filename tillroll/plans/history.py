"""The table of every published monthly figure and the days on which it held.

Each snapshot taken in adds one folder ``taken=<its date>`` with the periods it
closed and those that hold after it. Older folders are never touched, and a
newer snapshot needs the latest of them only. Taking a snapshot in again writes
its folder again, with the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import grid
from tillroll.operators.validity import HISTORY_COLUMNS, HISTORY_DDL, snapshot_values, validity_periods, with_newer_snapshot
from tillroll.plans.series import grid_lines
from tillroll.session import fresh_dir


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(f"{HISTORY_DDL}, taken DATE").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], f"{HISTORY_DDL}, taken DATE")
        raise


def take_in_snapshots(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Take the grid files of one or more snapshots into the history at ``path``.

    The first time all of them become periods at once. Later ``lines`` must hold
    one snapshot, as new as the latest one or newer; lines without usable
    figures change nothing.
    """
    values = snapshot_values(grid.candidates(lines))
    first, last = values.agg(F.min("ingest_date"), F.max("ingest_date")).first()
    if last is None:
        return
    stored = _stored(spark, path)
    latest, before = stored.agg(F.max("taken"), F.max(F.when(F.col("taken") < last, F.col("taken")))).first()
    if latest is None or before is None and latest == last:
        periods = validity_periods(values)
    elif first != last or last < latest:
        raise ValueError(f"the history ends with {latest}; take in one snapshot at a time from then on")
    else:
        held = stored.where((F.col("taken") == before) & F.col("valid_to").isNull())
        periods = with_newer_snapshot(held, values)
    periods.write.mode("overwrite").parquet(f"{path}/taken={last}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every period: the closed ones, and those that hold after the latest snapshot."""
    stored = _stored(spark, path)
    latest = stored.agg(F.max("taken")).first()[0]
    return stored.where(F.col("valid_to").isNotNull() | (F.col("taken") == F.lit(latest))).select(*HISTORY_COLUMNS)


def series_validity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published figure with the days on which it held: the older snapshots
    at once, then the newest one by itself."""
    lines, path = grid_lines(spark, data_dir), fresh_dir(spark, "series/history")
    newest = lines.agg(F.max("ingest_date")).first()[0]
    take_in_snapshots(spark, lines.where(F.col("ingest_date") < newest), path)
    take_in_snapshots(spark, lines.where(F.col("ingest_date") == newest), path)
    return read_history(spark, path)
