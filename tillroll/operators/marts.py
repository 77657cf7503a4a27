"""Fact tables and dashboard tiles over the monthly aggregate.

Inputs hold one row per category and month, so these aggregations are small;
they run on the aggregate instead of the sale rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import first_of_month
from tillroll.functions.numbers import exact_sum


def sort_revenue_desc(df: DataFrame) -> DataFrame:
    """Highest revenue first (NULL last), then category."""
    return df.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def sort_chronological(df: DataFrame) -> DataFrame:
    """Year, then month, ascending; the NULL period last."""
    return df.orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def sales_by_category(monthly: DataFrame) -> DataFrame:
    """Revenue, quantity and transaction count per category (count = sum of counts)."""
    return sort_revenue_desc(
        monthly.groupBy("category").agg(
            exact_sum("total_revenue").alias("total_revenue"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )


def sales_over_time(monthly: DataFrame) -> DataFrame:
    """Revenue and quantity per month, with the month's first day."""
    return sort_chronological(
        monthly.groupBy("year", "month")
        .agg(
            exact_sum("total_revenue").alias("total_revenue"),
            F.sum("total_quantity").alias("total_quantity"),
        )
        .select("year", "month", first_of_month("year", "month").alias("sale_month"), "total_revenue", "total_quantity")
    )


def revenue_by_category_tile(monthly: DataFrame) -> DataFrame:
    """Bar chart data: revenue per category, highest first."""
    return sort_revenue_desc(monthly.groupBy("category").agg(exact_sum("total_revenue").alias("total_revenue")))


def revenue_over_time_tile(monthly: DataFrame) -> DataFrame:
    """Line chart data: revenue per year and month in time order."""
    return sort_chronological(monthly.groupBy("year", "month").agg(exact_sum("total_revenue").alias("total_revenue")))
