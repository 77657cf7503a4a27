"""Message-topic and notification jobs run over the stored tables.

The stored ``stream_messages`` table is read as a file stream (each file is one
arrival), which exercises the same queries, checkpoints and sinks a live topic
would; :func:`tillroll.streaming.common.kafka_stream` is the live source.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.messages import decode, repeated_payloads
from tillroll.operators.objects import latest_object_state, reconcile_uploads
from tillroll.plans.series import CURATED_COLUMNS, curate, grid_lines
from tillroll.schemas import CURATED_SERIES_DDL, MESSAGE_SCHEMA, OBJECT_EVENT_SCHEMA
from tillroll.session import fresh_dir
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming import ingest, merges
from tillroll.streaming.common import run_to_end
from tillroll.streaming.publish import publish_to_folder
from tillroll.streaming.upload_refresh import start_upload_refresh

MESSAGES_TABLE = "stream_messages"
EVENTS_TABLE = "object_events"
TOPIC = "retail-monthly-sales"


def messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored messages read as a file stream."""
    return stream_table(spark, data_dir, MESSAGES_TABLE, MESSAGE_SCHEMA)


def stream_decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its payload decoded against the five-field schema."""
    return decode(read_table(spark, data_dir, MESSAGES_TABLE), keep=("partition", "offset"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole stream job from the earliest message to the end, registering its
    output as ``retail.retail_sales_streaming``; returns the partitioned output
    as committed."""
    work = fresh_dir(spark, "streams/ingest")
    table = "retail.retail_sales_streaming"
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # the previous registration points at an older run's folder
    ingest.run_ingest_once(
        spark, messages_stream(spark, data_dir), f"{work}/output", f"{work}/checkpoint", table=table
    )
    return ingest.read_ingested(spark, f"{work}/output")


def stream_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per reported month in the stream job's table, read by its name; the
    table is there from the stream's start and follows it."""
    stream_ingest(spark, data_dir)
    return spark.table("retail.retail_sales_streaming").groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def stream_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest's side output: dropped messages, raw, in a quarantine folder."""
    work = fresh_dir(spark, "streams/quarantine")
    run_to_end(
        ingest.start_quarantine(
            spark, messages_stream(spark, data_dir), f"{work}/output", f"{work}/checkpoint", available_now=True
        )
    )
    return spark.read.parquet(f"{work}/output").select("partition", "offset", "timestamp", "raw_value")


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed monthly table holding the latest reported sales per series."""
    work = fresh_dir(spark, "streams/latest")
    run_to_end(
        merges.start_latest_upsert(
            spark, messages_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint", available_now=True
        )
    )
    return merges.read_latest_table(spark, f"{work}/table")


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message count and sales total per reported year and month."""
    work = fresh_dir(spark, "streams/totals")
    run_to_end(
        merges.start_monthly_totals(
            spark, messages_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint", available_now=True
        )
    )
    return merges.read_totals(spark, f"{work}/table")


def stream_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated series rows published as JSON messages to a message folder, and
    read back as ``year, month, category, value``."""
    folder = fresh_dir(spark, "streams/published")
    publish_to_folder(curate(grid_lines(spark, data_dir)).select(*CURATED_COLUMNS), folder, TOPIC)
    published = spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
    fields = decode(published, keep=("value",))
    return fields.select("year", "month", "category", F.col("value").cast("string").alias("value"))


def stream_duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages repeating an earlier message's payload, for producer audits."""
    return repeated_payloads(read_table(spark, data_dir, MESSAGES_TABLE))


def object_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each raw object from the notification log."""
    return latest_object_state(read_table(spark, data_dir, EVENTS_TABLE))


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that were never loaded, and loaded files that were never announced."""
    sale_files = read_table(spark, data_dir, "retail_txns").select(F.col("source_file").alias("object_key"))
    grid_files = grid_lines(spark, data_dir).select(F.col("path").alias("object_key"))
    return reconcile_uploads(read_table(spark, data_dir, EVENTS_TABLE), sale_files.unionByName(grid_files))


def upload_triggered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications read as a stream drive refreshes of the curated table; the
    grid files' content comes from the raw line store."""
    work = fresh_dir(spark, "streams/upload_refresh")
    events = stream_table(spark, data_dir, EVENTS_TABLE, OBJECT_EVENT_SCHEMA)
    run_to_end(
        start_upload_refresh(
            spark, events, grid_lines(spark, data_dir), f"{work}/curated", f"{work}/state", f"{work}/checkpoint",
            available_now=True,
        )
    )
    try:
        curated = spark.read.schema(CURATED_SERIES_DDL).parquet(f"{work}/curated")
    except AnalysisException as err:  # no announced file had usable rows
        if "PATH_NOT_FOUND" not in str(err):
            raise
        curated = spark.createDataFrame([], CURATED_SERIES_DDL)
    return curated.select(*CURATED_COLUMNS)
