import os

import pytest
from pyspark.sql import functions as F
from tillroll.operators.objects import latest_object_state
from tillroll.plans.streams import stream_monthly_totals
from tillroll.schemas import MESSAGE_SCHEMA
from tillroll.sinks.editions import read_edition, replace_edition

# Message payloads made up for the test (two figures, a repeat and the
# dirty shapes the ingest must keep or drop).
PAYLOADS = [
    '{"year": 2019, "month": 1, "category": "garden_centres", "sales": 318.25, "date": "2019-01-01"}',
    '{"year": 2019, "month": 2, "category": "garden_centres", "sales": 327.75, "date": "2019-02-01"}',
    '{"year": 2019, "month": 1, "category": "garden_centres", "sales": 318.25, "date": "2019-01-01"}',
    '{"year": 2019, "month": 3, "sales": 5.0}',
    '{"year": 1980, "month": 13, "sales": -1.0, "extra": 1}',
    '{"year": 2019, "month": 3}',
    '{"year": "2019", "month": 3, "sales": 5.0}',
    "{oops",
    None,
    '{"category": " RETAIL ", "sales": 12, "month": 2, "year": 2019}',
]
KEPT = 6


def messages(spark, payloads=PAYLOADS, partition=0, start=0):
    rows = [
        (None, None if p is None else bytearray(p.encode()), "topic", partition, start + i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "timestamp", F.timestamp_seconds(F.col("offset") + 1_700_000_000)
    )


def test_editions_take_turns_and_replays_change_nothing(spark, tmp_dir):
    ddl, root = "k int, n int", f"{tmp_dir}/table"

    def add(batch):
        def merged(before):
            return before.union(spark.createDataFrame([(batch, 1)], ddl)).groupBy("k").agg(F.sum("n").cast("int").alias("n"))

        replace_edition(spark, root, ddl, batch, merged)

    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "first")
    for batch in (0, 1, 1, 2, 2, 3):
        add(batch)
        assert sorted(map(tuple, read_edition(spark, root, ddl).collect())) == [(k, 1) for k in range(batch + 1)]
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "second")
    add(0)
    add(0)
    assert sorted(map(tuple, read_edition(spark, root, ddl).collect())) == [(0, 2), (1, 1), (2, 1), (3, 1)]
    assert sorted(f for f in os.listdir(f"{root}/stream=first") if f.startswith("turn")) == ["turn=0", "turn=1"]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        replace_edition(spark, root, ddl, 1, lambda before: before, own_state=True)


def test_latest_object_state(spark):
    from datetime import datetime

    events = [
        (1, datetime(2019, 1, 1), "ObjectCreated:Put", "b", "raw/x.csv", 10, "e1"),
        (1, datetime(2019, 1, 1), "ObjectCreated:Put", "b", "raw/x.csv", 10, "e1"),
        (2, datetime(2019, 1, 2), "ObjectRemoved:Delete", "b", "raw/x.csv", None, None),
        (3, datetime(2019, 1, 3), "ObjectCreated:Put", "b", "raw/y.csv", 5, "e3"),
        (4, datetime(2019, 1, 3), "ObjectCreated:CompleteMultipartUpload", "b", "raw/y.csv", 7, "e4"),
    ]
    df = spark.createDataFrame(
        events, "event_id long, event_time timestamp, event_name string, bucket string, object_key string, "
        "object_size long, etag string"
    )
    state = {r.object_key: r for r in latest_object_state(df).collect()}
    assert (state["raw/x.csv"].exists, state["raw/x.csv"].events, state["raw/x.csv"].object_size) == (False, 2, None)
    assert (state["raw/y.csv"].last_event_name, state["raw/y.csv"].object_size) == (
        "ObjectCreated:CompleteMultipartUpload", 7)


def test_table_stored_as_a_folder_is_streamed_whole(spark, tmp_dir):
    messages(spark).repartition(3).write.parquet(f"{tmp_dir}/folder/stream_messages.parquet")
    assert stream_monthly_totals(spark, f"{tmp_dir}/folder").agg(F.sum("messages")).first()[0] == KEPT


def test_huge_figure_stays_in_the_total(spark, tmp_dir):
    # Figures made up for the test.
    payloads = ['{"year": 2018, "month": 7, "sales": 1e30}', '{"year": 2018, "month": 7, "sales": 5}']
    messages(spark, payloads).write.parquet(f"{tmp_dir}/huge/stream_messages.parquet")
    assert [r.total_sales for r in stream_monthly_totals(spark, f"{tmp_dir}/huge").collect()] == [1e30]
