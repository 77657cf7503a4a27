"""Transaction jobs and reports: sale rows -> monthly category aggregate ->
tiles, growth, audits, incremental and warehouse loads.

At scale the sale rows are the only large input. Every report here scans only
the columns it needs and either stays narrow or aggregates with map-side
combining, so the shuffles carry group totals rather than rows (the exceptions
are the exact-repeat removal and the distinct-id audit, which must bring equal
ids together).
"""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import growth, marts, nowcast, repairs, summaries
from tillroll.operators import transactions as tx
from tillroll.schemas import MONTHLY_AGGREGATE_SCHEMA
from tillroll.session import fresh_dir
from tillroll.sinks.files import write_parquet_replace
from tillroll.sources.tables import read_table
from tillroll.sources.transactions import read_sale_csv

log = logging.getLogger("tillroll.plans.transactions")

SALES_TABLE = "retail_txns"
AGGREGATE_COLUMNS = [f.name for f in MONTHLY_AGGREGATE_SCHEMA.fields]


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sale rows."""
    return read_table(spark, data_dir, SALES_TABLE)


# ---------------------------------------------------------------- the job


def run_monthly_aggregate_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read the sale CSV files below ``input_path`` (declared schema; a header
    that names other columns fails the run) and replace the unpartitioned
    Parquet aggregate at ``output_path``."""
    aggregate = tx.monthly_aggregate(read_sale_csv(spark, input_path))
    write_parquet_replace(aggregate.select(*AGGREGATE_COLUMNS), output_path)
    return spark.read.parquet(output_path)


def transactions_monthly_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and row count per category and sale month, written as
    unpartitioned Parquet (replacing earlier output) and read back."""
    out = fresh_dir(spark, "transactions/monthly_aggregate")
    write_parquet_replace(tx.monthly_aggregate(sales(spark, data_dir)).select(*AGGREGATE_COLUMNS), out)
    return spark.read.parquet(out).select(*AGGREGATE_COLUMNS)


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly aggregate as a lazy plan (no write)."""
    return tx.monthly_aggregate(sales(spark, data_dir))


# ---------------------------------------------------------------- reports


def transactions_exact_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale id, columns unchanged."""
    return tx.drop_exact_repeats(sales(spark, data_dir))


def transactions_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale file: rows, distinct ids, rows without a usable date, upload day."""
    return tx.file_counts(sales(spark, data_dir))


def transactions_months_touched_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale file, the sale months it touches and whether they were late."""
    return tx.months_touched_by_file(sales(spark, data_dir))


def transactions_unplaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot be placed in a month or carry no revenue, written as a
    quarantine dataset beside the aggregate and read back."""
    out = fresh_dir(spark, "transactions/quarantine_unplaced")
    write_parquet_replace(tx.unplaced_rows(sales(spark, data_dir)), out)
    return spark.read.parquet(out).select("id", "source_file", "sale_date", "reason")


def transactions_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category texts that differ only by case or surrounding spaces."""
    return tx.category_spellings(sales(spark, data_dir))


def revenue_by_category_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar chart: revenue per category, highest first."""
    return marts.revenue_by_category_tile(monthly(spark, data_dir))


def revenue_over_time_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line chart: revenue per year and month in time order."""
    return marts.revenue_over_time_tile(monthly(spark, data_dir))


def transactions_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year revenue growth per category."""
    return growth.year_over_year(
        monthly(spark, data_dir),
        value="total_revenue",
        total="total_revenue",
        prior="prior_year_revenue",
        pct="yoy_growth_pct",
    )


def transactions_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth per category within each year."""
    return growth.month_over_month(
        monthly(spark, data_dir), value="total_revenue", prev="prev_month_revenue", pct="mom_growth_pct"
    )


def write_clean_sales(txns: DataFrame, path: str) -> DataFrame:
    """Replace the table of clean sales at ``path``, partitioned by sale year and
    month, and read it back. Months are spread over as many tasks as their size
    asks for."""
    cleaned = tx.clean_sales_by_month(txns)
    cleaned.write.mode("overwrite").partitionBy("year", "month").parquet(path)
    return txns.sparkSession.read.schema(cleaned.schema).parquet(path).drop("year", "month")


def transactions_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of clean sales: each sale once, typed, one spelling per category."""
    return write_clean_sales(sales(spark, data_dir), fresh_dir(spark, "transactions/clean"))


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products ranked by revenue within each category and year."""
    return tx.product_ranking(tx.clean_sales(sales(spark, data_dir)))


def transactions_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose quantity or price is far from what their product usually has."""
    return repairs.outliers(tx.clean_sales(sales(spark, data_dir)))


def transactions_gaps_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of clean sales with missing categories and prices filled from
    other sales of the same product."""
    return repairs.fill_gaps(transactions_clean_table(spark, data_dir))


def revenue_nowcast(spark: SparkSession, data_dir: str, today: date = date(2024, 12, 31)) -> DataFrame:
    """Revenue per category and month as known on a day, and what it will come to
    once late files are in."""
    return nowcast.revenue_nowcast(nowcast.uploaded_sales(sales(spark, data_dir)), today)


def take_in_summaries(txns: DataFrame, path: str) -> DataFrame:
    """Store a summary of each sale file in ``txns`` that has none at ``path``
    yet, and return all summaries. Only new files' rows are summarised, so
    ``txns`` can hold new files alone, and repeating a file changes nothing."""
    spark = txns.sparkSession
    stored = spark.read.schema(summaries.SUMMARY_DDL)
    try:
        txns = txns.join(stored.parquet(path).select("source_file").distinct(), "source_file", "left_anti")
    except AnalysisException as err:  # the first files
        if "PATH_NOT_FOUND" not in str(err):
            raise
    summaries.summarise_files(tx.clean_sales(txns)).write.mode("append").parquet(path)
    return stored.parquet(path)


def sales_period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, distinct products and typical prices of each category's months and
    years, from one stored summary per sale file."""
    path = fresh_dir(spark, "transactions/summaries")
    return summaries.period_figures(take_in_summaries(sales(spark, data_dir), path))


# ---------------------------------------------------------------- incremental


FILE_TOTALS_DDL = (
    "source_file string, category string, year int, month int, total_quantity bigint, total_revenue double, transaction_count bigint"
)


def _file_totals(spark: SparkSession, state_root: str) -> DataFrame:
    try:
        return spark.read.schema(FILE_TOTALS_DDL).parquet(state_root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], FILE_TOTALS_DDL)
        raise


def sale_files(txns: DataFrame) -> DataFrame:
    """The sale files present, with their upload day (one row per file)."""
    return txns.select("source_file").distinct().withColumn("upload_date", tx.upload_date())


def run_incremental_batch(
    spark: SparkSession,
    txns: DataFrame,
    state_root: str,
    max_files: int | None = None,
    files: DataFrame | None = None,
) -> int:
    """Process sale files not processed yet: append their monthly totals to those
    of earlier files under ``state_root``.

    Pending files are taken in upload-date order (file name breaks ties), at
    most ``max_files`` per run. The stored totals also tell which files are done,
    so one append records both: a run that fails leaves nothing and can be
    repeated, and a run without new files appends nothing. Returns the number of
    files processed.

    ``files`` is the listing of arrived files (``source_file, upload_date``);
    by default it is derived from ``txns``.
    """
    if files is None:
        files = sale_files(txns)
    pending = files.join(_file_totals(spark, state_root).select("source_file").distinct(), "source_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy(F.col("upload_date").asc_nulls_last(), "source_file").limit(max_files)
    batch_files = pending.checkpoint(eager=True)
    count, first, last = batch_files.agg(F.count("source_file"), F.min("source_file"), F.max("source_file")).first()
    if count == 0:
        log.info("no new sale files; totals left unchanged")
        return 0
    # The range of names reaches the scan, which skips row groups outside it.
    batch_rows = txns.where(F.col("source_file").between(first, last)).join(
        batch_files.select("source_file"), "source_file", "left_semi"
    )
    tx.monthly_aggregate(batch_rows, "source_file").write.mode("append").parquet(state_root)
    log.info("processed %d sale files", count)
    return count


def read_incremental_aggregate(spark: SparkSession, state_root: str) -> DataFrame:
    """The monthly aggregate of all files processed so far. Late rows add to the
    months they belong to."""
    return tx.merge_monthly_aggregates(_file_totals(spark, state_root))


def transactions_incremental_by_file(spark: SparkSession, data_dir: str, runs: int = 4) -> DataFrame:
    """Incremental job run over all sale files in about ``runs`` batches, then
    once more with nothing new; the final aggregate equals the full job's."""
    txns = sales(spark, data_dir)
    state_root = fresh_dir(spark, "transactions/incremental")
    files = sale_files(txns).checkpoint(eager=True)
    per_run = max(1, math.ceil(files.count() / runs))
    while run_incremental_batch(spark, txns, state_root, per_run, files):
        pass
    return read_incremental_aggregate(spark, state_root).select(*AGGREGATE_COLUMNS)
