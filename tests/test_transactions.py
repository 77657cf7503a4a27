import csv
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tillroll.operators import common, marts, nowcast, repairs, summaries
from tillroll.operators import transactions as tx
from tillroll.plans.transactions import (
    read_incremental_aggregate,
    run_incremental_batch,
    run_monthly_aggregate_job,
    write_clean_sales,
)
from tillroll.sources.transactions import read_sale_csv

SCHEMA = "id bigint, product string, category string, quantity int, unit_price double, sale_date string, source_file string"
FILE_A = "landing/sales/upload_date=2024-01-25/batch-000-00.csv"
FILE_B = "landing/sales/upload_date=2024-03-02/batch-000-00.csv"

# Ten sale lines in January 2024 over four categories (made up for the test).
SAMPLE = [
    (1, "Rake", "Garden", 6, 31.25, "2024-01-03"),
    (2, "Ukulele", "Music", 4, 88.15, "2024-01-03"),
    (3, "Notebook", "Office", 31, 3.4, "2024-01-05"),
    (4, "Planter", "Garden", 11, 42.4, "2024-01-09"),
    (5, "Kite", "Toys", 14, 17.35, "2024-01-11"),
    (6, "Stapler", "Office", 13, 8.2, "2024-01-12"),
    (7, "Hose", "Garden", 2, 58.05, "2024-01-19"),
    (8, "Guitar strings", "Music", 9, 13.6, "2024-01-26"),
    (9, "Puzzle", "Toys", 6, 21.85, "2024-01-30"),
    (10, "Tape", "Office", 1, 2.05, "2024-01-31"),
]


def sample(spark, extra=()):
    rows = [r + (FILE_A,) for r in SAMPLE] + list(extra)
    return spark.createDataFrame(rows, SCHEMA)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_monthly_aggregate_of_the_sample(spark):
    agg = by_key(tx.monthly_aggregate(sample(spark)), "category", "year", "month")
    assert set(agg) == {(c, 2024, 1) for c in ("Garden", "Music", "Toys", "Office")}
    garden = agg[("Garden", 2024, 1)]
    assert (garden.total_quantity, garden.transaction_count) == (19, 3)
    assert garden.total_revenue == pytest.approx(770.0)
    assert agg[("Music", 2024, 1)].total_revenue == pytest.approx(475.0)
    assert agg[("Toys", 2024, 1)].total_revenue == pytest.approx(374.0)
    assert agg[("Office", 2024, 1)].total_revenue == pytest.approx(214.05)


def test_marts_and_tiles(spark):
    monthly = tx.monthly_aggregate(sample(spark))
    by_cat = marts.sales_by_category(monthly).collect()
    assert [r.category for r in by_cat] == ["Garden", "Music", "Toys", "Office"]
    over_time = marts.sales_over_time(monthly).collect()
    assert len(over_time) == 1
    assert over_time[0].sale_month.isoformat() == "2024-01-01"
    assert over_time[0].total_revenue == pytest.approx(1833.05)
    assert over_time[0].total_quantity == 97
    tile = marts.revenue_by_category_tile(monthly).collect()
    assert [r.category for r in tile] == ["Garden", "Music", "Toys", "Office"]


def test_dirty_rows_keep_their_groups(spark):
    extra = [
        (11, "Pillow", "Garden", 2, 10.0, "2024-02-03", FILE_B),  # a second month
        (12, "Pillow", "Garden", 4, None, "2024-02-04", FILE_B),  # NULL price: counted, no revenue
        (13, "Pillow", "Garden", 1, 5.0, "2024-02-30", FILE_B),  # impossible date
        (14, "Thing", None, 1, 5.0, "2024-02-05", FILE_B),  # NULL category
        (15, "Pillow", "Garden", -3, 10.0, "2024-02-06", FILE_B),  # a return
        (16, "Pillow", "home ", 1, 1.0, "2024-02-06", FILE_B),  # other spelling: own group
    ]
    agg = by_key(tx.monthly_aggregate(sample(spark, extra)), "category", "year", "month")
    feb = agg[("Garden", 2024, 2)]
    assert (feb.total_quantity, feb.transaction_count) == (3, 3)
    assert feb.total_revenue == pytest.approx(-10.0)
    assert agg[("Garden", None, None)].transaction_count == 1
    assert agg[(None, 2024, 2)].transaction_count == 1
    assert agg[("home ", 2024, 2)].transaction_count == 1
    assert sum(r.transaction_count for r in agg.values()) == 16
    by_cat = by_key(marts.sales_by_category(tx.monthly_aggregate(sample(spark, extra))), "category")
    assert by_cat[("Garden",)].transaction_count == 3 + 3 + 1


def test_unplaced_rows_reason_order(spark):
    rows = [
        (1, "a", "X", 1, 1.0, None, FILE_A),
        (2, "a", "X", 1, 1.0, "later", FILE_A),
        (3, "a", "X", None, None, "2024-01-01", FILE_A),
        (4, "a", "X", 1, None, "2024-01-01", FILE_A),
        (5, "a", None, 1, 1.0, "2024-01-01", FILE_A),
        (6, "a", "X", -1, 0.0, "2024-01-01", FILE_A),
    ]
    got = {r.id: r.reason for r in tx.unplaced_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "date_missing", 2: "date_unparseable", 3: "quantity_missing", 4: "price_missing",
                   5: "category_missing"}


def test_file_audits(spark):
    rows = [r + (FILE_A,) for r in SAMPLE] + [SAMPLE[0] + (FILE_A,)] + [
        (20, "x", "Garden", 1, 1.0, "2023-12-31", FILE_B),
        (21, "x", "Garden", 1, 1.0, "2024-03-01", FILE_B),
        (22, "x", "Garden", 1, 1.0, "bad", FILE_B),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    counts = by_key(tx.file_counts(df), "source_file")
    assert (counts[(FILE_A,)].rows, counts[(FILE_A,)].distinct_ids, counts[(FILE_A,)].undated_rows) == (11, 10, 0)
    assert counts[(FILE_B,)].undated_rows == 1
    assert counts[(FILE_B,)].upload_date.isoformat() == "2024-03-02"
    touched = by_key(tx.months_touched_by_file(df), "source_file", "year", "month")
    assert touched[(FILE_B, 2023, 12)].late is True
    assert touched[(FILE_B, 2024, 3)].late is False
    assert touched[(FILE_B, None, None)].late is None
    assert touched[(FILE_A, 2024, 1)].rows == 11
    assert tx.drop_exact_repeats(df).count() == 13


def test_incremental_runs_equal_the_full_job(spark, tmp_dir):
    extra = [(11, "late", "Garden", 2, 10.0, "2024-01-02", FILE_B), (12, "x", None, 1, None, "", FILE_B)]
    df = sample(spark, extra)
    state = f"{tmp_dir}/state"
    assert run_incremental_batch(spark, df, state, max_files=1) == 1
    assert run_incremental_batch(spark, df, state, max_files=1) == 1
    assert run_incremental_batch(spark, df, state, max_files=1) == 0  # nothing new, nothing committed
    got = by_key(read_incremental_aggregate(spark, state), "category", "year", "month")
    want = by_key(tx.monthly_aggregate(df), "category", "year", "month")
    assert set(got) == set(want)
    for k, row in want.items():
        assert got[k].transaction_count == row.transaction_count
        assert got[k].total_quantity == row.total_quantity
        assert (got[k].total_revenue is None) == (row.total_revenue is None)
        if row.total_revenue is not None:
            assert got[k].total_revenue == pytest.approx(row.total_revenue)


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        writer = csv.writer(fh)
        writer.writerow(header)
        writer.writerows(rows)


def test_csv_job_reads_declared_schema_and_replaces_output(spark, tmp_dir):
    header = ["id", "product", "category", "quantity", "unit_price", "sale_date"]
    rows = [list(r) for r in SAMPLE] + [[11, "Comma, Inc. mug", " Garden", 1, 2.5, " 2024-01-31 "]]
    _write_csv(f"{tmp_dir}/raw/upload_date=2024-02-01/batch-1.csv", header, rows)
    out = f"{tmp_dir}/processed"
    first = run_monthly_aggregate_job(spark, f"{tmp_dir}/raw", out)
    assert first.count() == 5
    again = run_monthly_aggregate_job(spark, f"{tmp_dir}/raw", out)
    assert again.count() == 5
    spaced = by_key(again, "category", "year", "month")[(" Garden", 2024, 1)]
    assert spaced.transaction_count == 1
    files = read_sale_csv(spark, f"{tmp_dir}/raw", root=tmp_dir).select("source_file").distinct().collect()
    assert [r[0] for r in files] == ["raw/upload_date=2024-02-01/batch-1.csv"]


def test_csv_header_with_other_names_fails(spark, tmp_dir):
    _write_csv(f"{tmp_dir}/raw/b.csv", ["id", "product", "category", "qty", "unit_price", "sale_date"], [[1, "a", "b", 1, 1.0, "2024-01-01"]])
    with pytest.raises(Exception):
        read_sale_csv(spark, f"{tmp_dir}/raw").collect()


def test_category_spellings(spark):
    rows = [
        (1, "a", "Garden", 1, 1.0, "2024-01-01", FILE_A),
        (2, "a", "garden", 1, 1.0, "2024-01-01", FILE_A),
        (3, "a", "Garden ", 1, 1.0, "2024-01-01", FILE_A),
        (4, "a", "Garden", 1, 1.0, "2024-01-01", FILE_A),
        (5, "a", "Office", 1, 1.0, "2024-01-01", FILE_A),
        (6, "a", None, 1, 1.0, "2024-01-01", FILE_A),
    ]
    got = {r.category: (r.canonical, r.rows, r.spellings)
           for r in tx.category_spellings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"Garden": ("garden", 2, 3), "garden": ("garden", 1, 3), "Garden ": ("garden", 1, 3)}


def test_csv_schema_inference_option(spark, tmp_dir):
    header = ["id", "product", "category", "quantity", "unit_price", "sale_date"]
    _write_csv(f"{tmp_dir}/raw/b.csv", header, [list(r) for r in SAMPLE])
    inferred = read_sale_csv(spark, f"{tmp_dir}/raw", infer_schema=True)
    types = dict(inferred.dtypes)
    assert types["quantity"] == "int" and types["unit_price"] == "double"
    agg = by_key(tx.monthly_aggregate(inferred), "category", "year", "month")
    assert agg[("Garden", 2024, 1)].transaction_count == 3


def test_incremental_run_without_a_cap_takes_every_file(spark, tmp_dir):
    extra = [(11, "late", "Garden", 2, 10.0, "2024-01-02", FILE_B)]
    df = sample(spark, extra)
    state = f"{tmp_dir}/state"
    assert run_incremental_batch(spark, df, state) == 2
    assert run_incremental_batch(spark, df, state) == 0
    got = by_key(read_incremental_aggregate(spark, state), "category", "year", "month")
    assert got[("Garden", 2024, 1)].transaction_count == 4


def sale_copies(spark, sales):
    """Made-up sales, each written twice."""
    return spark.range(2 * sales).selectExpr(
        f"id % {sales} AS id", "'p' AS product", "' Toys' AS category", "2 AS quantity", "1.5D AS unit_price",
        "concat('2024-12-0', id % 9 + 1) AS sale_date", "'landing/sales/upload_date=2024-12-01/batch-1.csv' AS source_file",
    )


def plan_below(df, exchange):
    """What runs before the rows of ``df`` are dealt out by ``exchange``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert exchange in plan
    return plan.split(exchange)[-1]


def test_copies_are_removed_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    once = tx.drop_exact_repeats(sale_copies(spark, 100))
    assert once.count() == 100 and once.rdd.getNumPartitions() == 20
    assert "Aggregate" not in plan_below(once, "hashpartitioning(id")


def test_clean_sales_are_dealt_out_once(spark, tmp_dir):
    by_month = tx.clean_sales_by_month(sale_copies(spark, 100))
    assert "Exchange" not in plan_below(by_month, "rangepartitioning(year")
    stored = write_clean_sales(sale_copies(spark, 100), f"{tmp_dir}/clean")
    assert stored.count() == stored.select("id").distinct().count() == 100
    assert {r.category for r in stored.collect()} == {"toys"}


def test_clean_table_sorts_no_rows_before_they_are_dealt_out(spark):
    below = plan_below(tx.clean_sales_by_month(sale_copies(spark, 100)), "rangepartitioning(year")
    assert "Aggregate" not in below and "Sort" not in below


def test_summaries_sort_no_rows_before_copies_meet(spark):
    summary = summaries.summarise_files(tx.clean_sales(sale_copies(spark, 20)))
    assert [r.sales for r in summary.collect()] == [20]
    assert "Aggregate" not in plan_below(summary, "hashpartitioning(id")


def test_nowcast_counts_copies_once(spark):
    sales = tx.clean_sales(sale_copies(spark, 20))
    assert [r.known_revenue for r in nowcast.revenue_nowcast(sales, date(2024, 12, 31)).collect()] == [60.0]
    assert "Aggregate" not in plan_below(sales.select("category", "sale_date", "revenue", "source_file"), "hashpartitioning(id")


def test_prices_by_day_sort_no_sales_before_they_are_dealt_out(spark):
    sales = tx.typed_sales(sale_copies(spark, 20)).selectExpr("id", "string(id) AS product", "unit_price", "sale_date")
    below = plan_below(repairs.prices_by_day(sales), "hashpartitioning(product")
    assert "Aggregate" not in below and "Sort" not in below


def test_few_tasks_are_not_merged_into_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    once = tx.clean_sales(sale_copies(spark, 150))
    assert once.count() == 150 and once.rdd.getNumPartitions() == 3


def test_nowcast_reads_sales_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    sales = tx.clean_sales(sale_copies(spark, 100)).select("category", "sale_date", "revenue", "source_file")
    assert sales.count() == 100 and sales.rdd.getNumPartitions() == 2


def test_nowcast_deals_out_upload_dates_not_paths(spark):
    path = F.concat(F.lit("landing/sales/upload_date=2024-12-01/batch-"), "id", F.lit(".csv"))
    sales = nowcast.uploaded_sales(sale_copies(spark, 20).withColumn("source_file", path))
    assert [r.known_revenue for r in nowcast.revenue_nowcast(sales, date(2024, 12, 31)).collect()] == [60.0]
    assert "AS upload_date" in plan_below(sales, "hashpartitioning(id")


def test_monthly_aggregate_reads_dates_without_a_pattern(spark):
    plan = tx.monthly_aggregate(sale_copies(spark, 20))._jdf.queryExecution().optimizedPlan().toString()
    assert "as date" in plan.lower() and "gettimestamp" not in plan.lower()
