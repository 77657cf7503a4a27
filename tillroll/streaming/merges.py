"""Streams that keep a keyed table current: latest report per month and series,
and running totals per month.

The tables hold one row per month (and series), so each batch writes them anew,
as an edition derived from the one before. A replayed batch writes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.numbers import exact_sum
from tillroll.operators.messages import kept_records, latest_per_key, reduce_latest
from tillroll.sinks.editions import read_edition, replace_edition
from tillroll.streaming.common import query_name, start

LATEST_DDL = (
    "year int, month int, category string, sales double, date string, reported_at timestamp, partition int, offset bigint"
)
TOTALS_DDL = "year int, month int, messages bigint, total_sales double"


def start_latest_upsert(
    spark: SparkSession, messages: DataFrame, table_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Upsert each batch into the keyed table: per (year, month, category) the
    report with the greatest timestamp, then partition, then offset wins. A
    stream on a new checkpoint goes on from what the table holds."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        def merged(before: DataFrame) -> DataFrame:
            report = F.struct("reported_at", "partition", "offset", "sales", "date").alias("report")
            known = before.select("year", "month", "category", report)
            return reduce_latest(known.unionByName(latest_per_key(batch))).select("year", "month", "category", "report.*")

        replace_edition(spark, table_root, LATEST_DDL, batch_id, merged)

    writer = messages.writeStream.foreachBatch(merge)
    return start(writer, query_name("latest_upsert", checkpoint), checkpoint, available_now, spark=spark)


def read_latest_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Latest reported sales per (year, month, category)."""
    return read_edition(spark, table_root, LATEST_DDL).select("year", "month", "category", "sales", "date", "reported_at")


def start_monthly_totals(
    spark: SparkSession, messages: DataFrame, table_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Running message count and sales total per reported (year, month).

    The checkpoint's state store keeps the totals (one entry per month, including
    late ones), and each batch writes them all. The table thus belongs to its
    checkpoint: a stream on another one fails rather than replace totals by those
    of the messages it has read itself.
    """
    totals = kept_records(messages).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("messages"), exact_sum("sales").alias("total_sales")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        replace_edition(spark, table_root, TOTALS_DDL, batch_id, lambda _: batch, own_state=True)

    writer = totals.writeStream.outputMode("complete").foreachBatch(store)
    return start(writer, query_name("monthly_totals", checkpoint), checkpoint, available_now, spark=spark)


def read_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """Message count and sales total per (year, month)."""
    return read_edition(spark, table_root, TOTALS_DDL)
