"""Published monthly figures with the days on which each value held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIGURE = ["category", "year", "month"]
HISTORY_COLUMNS = [*FIGURE, "sales", "valid_from", "valid_to"]
HISTORY_DDL = "category STRING, year INT, month INT, sales DOUBLE, valid_from DATE, valid_to DATE"


def snapshot_values(cands: DataFrame) -> DataFrame:
    """One value per snapshot and figure: that of its greatest path, then the
    greatest value."""
    last = F.max(F.struct("path", "sales"))["sales"]
    return cands.groupBy(*FIGURE, "ingest_date").agg(last.alias("sales"))


def validity_periods(values: DataFrame) -> DataFrame:
    """``snapshot_values`` as periods: a row for each stretch of snapshots in
    which a figure's value stays the same, up to the day of the snapshot that
    changes it (null: it still holds). Snapshots without the figure end nothing.
    """
    over_time = Window.partitionBy(*FIGURE).orderBy("ingest_date")
    changes = values.withColumn("before", F.lag("sales").over(over_time)).where("before IS NULL OR sales <> before")
    next_change = F.lead("ingest_date").over(over_time)
    return changes.select(*FIGURE, "sales", F.col("ingest_date").alias("valid_from"), next_change.alias("valid_to"))


def with_newer_snapshot(open_periods: DataFrame, values: DataFrame) -> DataFrame:
    """The periods that still held, and what one newer snapshot's ``values`` make
    of them: those it changes are closed, and its changed and new figures open."""
    new = values.select(*FIGURE, F.col("sales").alias("new_sales"), "ingest_date")
    met = open_periods.select(*HISTORY_COLUMNS[:-1]).join(new, FIGURE, "full")
    changed = F.col("new_sales").isNotNull() & ~F.col("sales").eqNullSafe(F.col("new_sales"))
    old = F.struct("sales", "valid_from", F.when(changed, F.col("ingest_date")).alias("valid_to"))
    opened = F.struct(F.col("new_sales").alias("sales"), F.col("ingest_date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    periods = F.array_compact(F.array(F.when(F.col("valid_from").isNotNull(), old), F.when(changed, opened)))
    return met.select(*FIGURE, F.inline(periods))


def as_of(history: DataFrame, day: str) -> DataFrame:
    """The figures that held on ``day``."""
    at = F.lit(day).cast("date")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select(*FIGURE, "sales")
