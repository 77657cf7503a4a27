"""Physical plans: scans read only the needed columns, filters reach the
scan, aggregations combine map-side, and nothing runs as a Python UDF."""

import re

import pytest

from tillroll.plans import series, streams, transactions


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def read_schemas(text):
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_monthly_aggregate_reads_four_columns_and_combines_map_side(spark, data_root, capsys):
    text = plan_text(transactions.monthly(spark, f"{data_root}/sf0.001"), capsys)
    assert read_schemas(text) == ["struct<category:string,quantity:int,unit_price:double,sale_date:string>"]
    assert "partial_sum" in text and "partial_count" in text


def test_snapshot_filter_reaches_the_scan(spark, data_root, capsys):
    lines = series.grid_lines(spark, f"{data_root}/sf0.001", ingest_date="2024-06-07")
    text = plan_text(series.curate(lines), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ingest_date,2024-06-07\)", text)
    assert all("line_number" not in schema for schema in read_schemas(text))


@pytest.mark.parametrize(
    "report",
    [
        transactions.transactions_file_counts,
        transactions.transactions_yearly_growth,
        series.series_winning_snapshot,
        series.seasonal_factors_extract,
        series.series_snapshot_diff,
        streams.stream_decode_json,
        streams.object_latest_state,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, data_root, capsys, report):
    text = plan_text(report(spark, f"{data_root}/sf0.001"), capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_large_partitions_are_written_by_several_tasks(spark, tmp_dir):
    from tillroll.sinks.files import write_partitioned

    rows = spark.range(1000).selectExpr("id", "2020 AS year", "CAST(id % 2 AS INT) AS month")
    write_partitioned(rows, f"{tmp_dir}/one")
    write_partitioned(rows, f"{tmp_dir}/four", tasks_per_partition=4)
    one, four = spark.read.parquet(f"{tmp_dir}/one"), spark.read.parquet(f"{tmp_dir}/four")
    assert len(one.inputFiles()) == 2 and 2 < len(four.inputFiles()) <= 8
    assert four.exceptAll(one).count() == one.exceptAll(four).count() == 0
