"""Declared schemas of the datasets the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# A sale line as exported to CSV (declared, never inferred).
SALE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("sale_date", T.StringType()),
    ]
)

# Monthly category aggregate of the transaction job.
MONTHLY_AGGREGATE_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
    ]
)

# Warehouse table of the monthly aggregate: typed, narrow periods.
WAREHOUSE_TABLE_DDL = (
    "category VARCHAR(64), total_quantity BIGINT, total_revenue DOUBLE, "
    "transaction_count BIGINT, year SMALLINT, month SMALLINT"
)

# One line of a raw grid file.
GRID_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

# Curated monthly series, partitioned by year and month on disk.
CURATED_SERIES_DDL = "category STRING, sales DOUBLE, date STRING, year INT, month INT"
CURATED_PARTITION_COLUMNS = ("year", "month")

# A message as a topic source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The decoded message record.
STREAM_RECORD_DDL = "year INT, month INT, category STRING, sales DOUBLE, date STRING"

# One storage notification.
OBJECT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("object_size", T.LongType()),
        T.StructField("etag", T.StringType()),
    ]
)
