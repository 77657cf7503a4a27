"""Storage notification log operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_object_state(events: DataFrame) -> DataFrame:
    """Current state of each object: the event with the greatest event time
    (ties: greatest event id) decides the last event, whether the object exists
    and its size; ``events`` counts distinct event ids, so redeliveries count once.

    Both aggregates combine map-side; the distinct count is planned as a
    two-level aggregation on (object, event_id), so a hot object is spread over
    many tasks.
    """
    last = F.max(F.struct("event_time", "event_id", "event_name", "object_size"))
    state = events.groupBy("bucket", "object_key").agg(
        last.alias("last"), F.countDistinct("event_id").alias("events")
    )
    return state.select(
        "bucket",
        "object_key",
        F.col("last.event_time").alias("last_event_time"),
        F.col("last.event_name").alias("last_event_name"),
        F.coalesce(F.col("last.event_name").startswith("ObjectCreated"), F.lit(False)).alias("exists"),
        F.col("last.object_size").alias("object_size"),
        "events",
    )


def announced_grid_files(events: DataFrame, pattern: str) -> DataFrame:
    """Distinct object keys of creation events whose key matches ``pattern``;
    removals, other folders, temporary uploads and redeliveries drop out."""
    return (
        events.filter(F.col("event_name").startswith("ObjectCreated") & F.col("object_key").rlike(pattern))
        .select(F.col("object_key").alias("path"))
        .distinct()
    )


def reconcile_uploads(events: DataFrame, files: DataFrame) -> DataFrame:
    """Whether each announced or loaded file is both.

    ``files`` has one row per loaded row, with its file as ``object_key``. The
    latest event of a key (greatest time, then id) says whether the object
    should be there. Events and rows meet in one aggregation that combines
    before the shuffle, so a file with very many rows costs one row per task.
    """
    announced = events.select(
        "object_key", F.struct("event_time", "event_id", "event_name").alias("event"), F.lit(0).alias("rows")
    )
    known = announced.unionByName(files.select("object_key", F.lit(1).alias("rows")), allowMissingColumns=True)
    state = known.groupBy("object_key").agg(F.max("event").alias("last"), F.sum("rows").alias("rows_loaded"))
    loaded = F.col("rows_loaded") > 0
    status = (
        F.when(F.col("last").isNull(), "not_announced")
        .when(F.col("last.event_name").startswith("ObjectCreated"), F.when(loaded, "loaded").otherwise("not_loaded"))
        .otherwise(F.when(loaded, "removed_but_loaded").otherwise("removed"))
    )
    return state.select(
        "object_key", F.col("last.event_time").alias("last_event_time"), "rows_loaded", status.alias("status")
    )
