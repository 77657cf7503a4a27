"""Refresh the curated series table when upload notifications announce new
raw grid files.

Each micro-batch of notifications is reduced to the creation events of
``.csv``/``.txt`` files directly in a snapshot folder of the raw root
(removals, staging copies, temporary uploads and redeliveries drop out). The
announced paths are recorded per batch with the years they hold (replacing that
batch's record, so a replay writes the same thing). The years that the files
hold now, or held when they were announced before, are then recomputed from all
files announced so far, and only those years' partitions are rewritten. Rerunning
a batch recomputes the same rows.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import grid, series
from tillroll.operators.objects import announced_grid_files
from tillroll.schemas import CURATED_SERIES_DDL
from tillroll.sinks.files import write_partitioned
from tillroll.streaming.common import query_name, start

log = logging.getLogger("tillroll.streaming.upload_refresh")


LEDGER_SCHEMA = "path string, years array<int>, batch long"


def _ledger(spark: SparkSession, ledger: str, up_to_batch: int) -> DataFrame:
    """Files announced so far, once for each batch that named them."""
    try:
        done = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise
    return done.filter(F.col("batch") <= up_to_batch)


def _months(spark: SparkSession, curated_root: str, years: list[int]) -> set[tuple[int, int]]:
    """Months of ``years`` that have rows in the curated table."""
    try:
        rows = spark.read.schema(CURATED_SERIES_DDL).parquet(curated_root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return set()
        raise
    return {tuple(r) for r in rows.where(F.col("year").isin(years)).select("year", "month").distinct().collect()}


def _refresh(
    spark: SparkSession,
    announced: DataFrame,
    batch_id: int,
    lines: DataFrame,
    curated_root: str,
    ledger: str,
    root: str,
) -> None:
    """Record this batch's announced paths, then rewrite the years their files
    hold or held from every file announced so far. A path announced again was
    uploaded again: what it no longer holds leaves the table."""
    paths = announced.select("path").distinct()
    held = grid.candidates(lines.join(paths, "path", "left_semi"), root).groupBy("path").agg(F.collect_set("year").alias("years"))
    (
        paths.join(held, "path", "left").withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(ledger)
    )
    known = _ledger(spark, ledger, batch_id)
    renewed = known.where(F.col("batch") == batch_id).select("path")
    # Candidate years lie within the accepted year range, so this list is
    # bounded by the range's size however much data arrives.
    touched = known.join(renewed, "path", "left_semi").select(F.explode("years").alias("year")).distinct()
    years = [r["year"] for r in touched.collect()]
    if not years:
        log.info("batch %d: no usable grid rows", batch_id)
        return
    before = _months(spark, curated_root, years)
    all_lines = lines.join(known.select("path").distinct(), "path", "left_semi")
    cands = grid.candidates(all_lines, root).filter(F.col("year").isin(years))
    curated = series.curated_rows(series.latest_revision(cands))
    after = {tuple(r) for r in cands.select("year", "month").distinct().collect()}
    write_partitioned(curated, curated_root, ("year", "month"), replace_only_written_partitions=True)
    for year, month in sorted(before - after):
        nothing = curated.drop("year", "month").limit(0)
        nothing.write.mode("overwrite").parquet(f"{curated_root}/year={year}/month={month}")
    log.info("batch %d: refreshed years %s", batch_id, sorted(years))


def start_upload_refresh(
    spark: SparkSession,
    events: DataFrame,
    lines: DataFrame,
    curated_root: str,
    state_root: str,
    checkpoint: str,
    root: str = grid.DEFAULT_ROOT,
    available_now: bool = False,
) -> StreamingQuery:
    """``events``: a stream of notifications; ``lines``: the raw line store to
    read announced files from (``path`` equals the notification's object key)."""
    ledger = f"{state_root}/announced"
    pattern = grid.grid_file_pattern(root)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _refresh(spark, announced_grid_files(batch, pattern), batch_id, lines, curated_root, ledger, root)

    writer = events.writeStream.foreachBatch(refresh)
    return start(writer, query_name("upload_refresh", checkpoint), checkpoint, available_now, spark=spark)


def start_raw_file_refresh(
    spark: SparkSession,
    raw_root: str,
    curated_root: str,
    state_root: str,
    checkpoint: str,
    root_label: str = grid.DEFAULT_ROOT,
    available_now: bool = False,
) -> StreamingQuery:
    """The same refresh driven by the raw folder itself: a file stream over the
    snapshot folders notices each new ``.csv``/``.txt`` file once (the
    checkpoint remembers files already seen), and its lines are read with
    :func:`tillroll.sources.grid.read_grid_files`."""
    from tillroll.sources.grid import read_grid_files

    ledger = f"{state_root}/announced"
    # Only the paths of new files are needed here; the content column of the
    # binary file source is not read when it is not selected.
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.{csv,txt}")
        .option("recursiveFileLookup", "true")
        .load(raw_root)
        .select(F.col("path").alias("file"))
    )
    pattern = r"/(ingest_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+\.(csv|txt))$"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        announced = (
            batch.filter(F.col("file").rlike(pattern))
            .select(F.concat(F.lit(root_label.rstrip("/") + "/"), F.regexp_extract("file", pattern, 1)).alias("path"))
        )
        lines = read_grid_files(spark, raw_root, root_label=root_label)
        _refresh(spark, announced, batch_id, lines, curated_root, ledger, root_label)

    writer = arrivals.writeStream.foreachBatch(refresh)
    return start(writer, query_name("raw_file_refresh", checkpoint), checkpoint, available_now, spark=spark)
