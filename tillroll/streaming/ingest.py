"""The stream job: decode JSON monthly figures, drop incomplete ones and append
them to a year/month partitioned Parquet dataset; rejected messages go to a
quarantine dataset of their own.

Both outputs use Spark's file sink, whose commit log makes every micro-batch
land exactly once even when a batch is retried or the job restarts. The two
queries read the same source with separate checkpoints, so either can be
replayed alone. The job is stateless: no watermark, no aggregation; a late
figure simply lands in its own year/month folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tillroll.operators.messages import RECORD_COLUMNS, kept_records, rejected_messages
from tillroll.schemas import STREAM_RECORD_DDL
from tillroll.sinks import catalog
from tillroll.streaming.common import query_name, run_to_end, start


PARTITIONS = ("year", "month", "arrived")


class OutputRegistration(StreamingQueryListener):
    """Registers the partitions that the query ``name`` has added to ``table``
    after each batch with input."""

    def __init__(self, spark: SparkSession, table: str, name: str):
        self.spark, self.table, self.name = spark, table, name

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.name and event.progress.numInputRows:
            catalog.register_partitions(self.spark, self.table)

    def onQueryTerminated(self, event) -> None:
        pass


def start_ingest(
    spark: SparkSession,
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = False,
    table: str | None = None,
) -> StreamingQuery:
    """Append kept records as Snappy Parquet partitioned by year, month and
    ``arrived``, the time of their batch in milliseconds, by which merges of
    small files tell old batches from new ones.

    Each batch is rebalanced by month before it is written: a month lands in
    few files, and adaptive execution splits one that is too large for a task.

    ``table`` names the output from the start: it can be read at once, and
    each batch's new partitions are registered while the stream runs.
    """
    writer = (
        kept_records(messages)
        .withColumn("arrived", F.unix_millis(F.current_timestamp()))
        .hint("rebalance", "year", "month")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("compression", "snappy")
        .partitionBy(*PARTITIONS)
    )
    name = query_name("ingest", checkpoint)
    if table:
        register_output(spark, table, output_path)
        spark.streams.addListener(OutputRegistration(spark, table, name))
    return start(writer, name, checkpoint, available_now, output_path, spark)


def start_quarantine(
    spark: SparkSession,
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the messages the ingest drops, raw, to a quarantine dataset."""
    writer = rejected_messages(messages).writeStream.outputMode("append").format("parquet")
    return start(writer, query_name("quarantine", checkpoint), checkpoint, available_now, output_path, spark)


def register_output(spark: SparkSession, table: str, output_path: str) -> None:
    """Register the ingest output as a partitioned external table (if absent)
    and pick up new partitions; a failure only warns."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(output_path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)  # before the first batch there is none
    if "." in table:
        catalog.ensure_database(spark, table.split(".")[0])
    catalog.ensure_external_table(
        spark, table, "category STRING, sales DOUBLE, date STRING, year INT, month INT, arrived BIGINT", output_path, PARTITIONS
    )
    catalog.register_partitions(spark, table)


def run_ingest_once(
    spark: SparkSession,
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    table: str | None = None,
) -> None:
    """Process everything available now, then stop; register ``table`` if named."""
    run_to_end(start_ingest(spark, messages, output_path, checkpoint, available_now=True, table=table))
    if table:
        register_output(spark, table, output_path)


def read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    """The ingest output through Spark, so only committed files are read."""
    return spark.read.schema(STREAM_RECORD_DDL).parquet(output_path).select(*RECORD_COLUMNS)
