"""Warehouse jobs: full-refresh load of the monthly aggregate into a typed,
sorted table, then the staging table and both fact tables.

The aggregate has one row per category and month, so these loads are small
whatever the sale volume; they run after the aggregate is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import marts
from tillroll.plans.transactions import monthly
from tillroll.schemas import WAREHOUSE_TABLE_DDL
from tillroll.session import lake_root
from tillroll.sinks import catalog

RAW_SCHEMA = "raw"
ANALYTICS_SCHEMA = "analytics"
LOADED_TABLE = f"{RAW_SCHEMA}.sales_processed"
STAGING_TABLE = f"{RAW_SCHEMA}.stg_sales"
BY_CATEGORY_TABLE = f"{ANALYTICS_SCHEMA}.fct_sales_by_category"
OVER_TIME_TABLE = f"{ANALYTICS_SCHEMA}.fct_sales_over_time"
LOADED_COLUMNS = ["category", "total_quantity", "total_revenue", "transaction_count", "year", "month"]
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
MAX_CATEGORY_LENGTH = 64


def ensure_schemas(spark: SparkSession) -> None:
    """Create the raw and analytics schemas and the typed table if absent."""
    root = lake_root(spark)
    catalog.ensure_database(spark, RAW_SCHEMA, f"{root}/warehouse/{RAW_SCHEMA}.db")
    catalog.ensure_database(spark, ANALYTICS_SCHEMA, f"{root}/warehouse/{ANALYTICS_SCHEMA}.db")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {LOADED_TABLE} ({WAREHOUSE_TABLE_DDL}) USING parquet")


def load_full_refresh(spark: SparkSession, aggregate: DataFrame) -> DataFrame:
    """Empty and reload the typed table from ``aggregate``, matching columns by
    name.

    The source is staged and checked first: a category over 64 characters or
    a year or month outside the 16-bit range raises before the table is
    touched, so a failed load leaves the previous rows in place. Rows are
    written range-partitioned and sorted by year and month, so files carry
    tight min/max statistics for period filters.
    """
    ensure_schemas(spark)
    staged = aggregate.select(*LOADED_COLUMNS).checkpoint(eager=True)
    bad = staged.filter(
        (F.length("category") > MAX_CATEGORY_LENGTH)
        | ~F.coalesce(F.col("year").between(SMALLINT_MIN, SMALLINT_MAX), F.lit(True))
        | ~F.coalesce(F.col("month").between(SMALLINT_MIN, SMALLINT_MAX), F.lit(True))
    )
    if not bad.isEmpty():
        raise ValueError(f"load of {LOADED_TABLE} refused: a category over {MAX_CATEGORY_LENGTH} characters "
                         "or a year or month outside the 16-bit range")
    typed = staged.select(
        F.col("category"),
        F.col("total_quantity").cast("bigint"),
        F.col("total_revenue").cast("double"),
        F.col("transaction_count").cast("bigint"),
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
    )
    laid_out = typed.repartitionByRange("year", "month").sortWithinPartitions("year", "month")
    laid_out.write.insertInto(LOADED_TABLE, overwrite=True)
    return spark.table(LOADED_TABLE)


def build_marts(spark: SparkSession) -> None:
    """Staging table (unchanged copy) and both fact tables, each replaced."""
    catalog.materialize(spark.table(LOADED_TABLE), STAGING_TABLE)
    staging = spark.table(STAGING_TABLE)
    catalog.materialize(marts.sales_by_category(staging), BY_CATEGORY_TABLE)
    catalog.materialize(marts.sales_over_time(staging), OVER_TIME_TABLE)


def warehouse_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly aggregate, rebuild staging and the fact tables, and
    return the loaded table."""
    loaded = load_full_refresh(spark, monthly(spark, data_dir))
    build_marts(spark)
    return loaded.select(*LOADED_COLUMNS)


def fct_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of revenue, quantity and count per category, replaced in the
    analytics schema; returned highest revenue first."""
    ensure_schemas(spark)
    catalog.materialize(marts.sales_by_category(monthly(spark, data_dir)), BY_CATEGORY_TABLE)
    return marts.sort_revenue_desc(spark.table(BY_CATEGORY_TABLE))


def fct_sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of revenue and quantity per month with its first day,
    replaced in the analytics schema; returned in time order."""
    ensure_schemas(spark)
    catalog.materialize(marts.sales_over_time(monthly(spark, data_dir)), OVER_TIME_TABLE)
    return marts.sort_chronological(spark.table(OVER_TIME_TABLE))
