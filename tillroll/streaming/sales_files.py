"""Streaming form of the transaction job: sale CSV files are read as they
arrive and the monthly category totals are kept current.

The streaming aggregation holds one state entry per (category, year, month);
with complete output each batch writes the whole (small) aggregate as a new
edition of its table. The file source records which files it has read in the
checkpoint, so a restart neither skips nor rereads a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.transactions import monthly_aggregate
from tillroll.sinks.editions import read_edition, replace_edition
from tillroll.sources.transactions import stream_sale_csv
from tillroll.streaming.common import query_name, start

AGGREGATE_DDL = (
    "category string, year int, month int, total_quantity bigint, total_revenue double, transaction_count bigint"
)


def start_sales_aggregate(
    spark: SparkSession,
    landing: str,
    table_root: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the monthly category aggregate of sale CSV files arriving below
    ``landing`` current in the table at ``table_root``, which belongs
    to this checkpoint."""
    rows = stream_sale_csv(spark, landing, max_files_per_trigger=max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        replace_edition(spark, table_root, AGGREGATE_DDL, batch_id, lambda _: batch, own_state=True)

    writer = monthly_aggregate(rows).writeStream.outputMode("complete").foreachBatch(store)
    return start(writer, query_name("sales_aggregate", checkpoint), checkpoint, available_now, spark=spark)


def read_sales_aggregate(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest monthly aggregate of the sale-file stream."""
    return read_edition(spark, table_root, AGGREGATE_DDL)
