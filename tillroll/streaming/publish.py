"""Publishing curated rows as unkeyed UTF-8 JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.messages import encode_records


def publish_to_folder(records: DataFrame, folder: str, topic: str) -> None:
    """Append the records as messages (the topic's column layout) to a message
    file folder that :func:`tillroll.streaming.common.message_file_stream` reads."""
    encoded = encode_records(records)
    encoded.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(folder)


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send the records to a topic (needs the Spark Kafka connector)."""
    encoded = encode_records(records)
    (
        encoded.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
