"""What recent months' revenue will come to once late sale files are in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_sum
from tillroll.operators.transactions import drop_exact_repeats, typed_sales, upload_date


def _months(day: Column) -> Column:
    return 12 * F.year(day) + F.month(day)


def growth_factors(cells: DataFrame) -> DataFrame:
    """How much revenue still grows after ``age`` months.

    ``cells`` has the known ``revenue`` by ``age`` of the sale month today and
    ``lag`` of the file behind it, in months. From one lag to the next, revenue
    grows by the ratio of what all months that have reached the next lag had by
    then; ``factor`` multiplies these ratios from ``age`` on.
    """
    reached = cells.where("age > 0").select("lag", "revenue", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("k"))
    sums = reached.groupBy("k").agg(
        exact_sum(F.when(F.col("lag") <= F.col("k"), F.col("revenue"))).alias("by_then"),
        exact_sum(F.when(F.col("lag") <= F.col("k") + 1, F.col("revenue"))).alias("by_next"),
    )
    ratio = F.when(F.col("by_then") > 0, F.coalesce("by_next", F.lit(0.0)) / F.col("by_then")).otherwise(1.0)
    # One row for each month of age, however many sales there are.
    return sums.select(F.col("k").alias("age"), F.product(ratio).over(Window.orderBy(F.desc("k"))).alias("factor"))


def uploaded_sales(txns: DataFrame) -> DataFrame:
    """Each sale once, with what the estimate needs of it.

    The upload date takes the place of the much longer file path before copies
    meet, so that tasks that deal out many millions of sales hold less.
    """
    return drop_exact_repeats(typed_sales(txns).select("id", "category", "sale_date", "revenue", upload_date().alias("upload_date")))


def revenue_nowcast(sales: DataFrame, today: date) -> DataFrame:
    """Known, estimated and final revenue per category and sale month.

    ``sales`` are clean sales or :func:`uploaded_sales`. Known are those in files uploaded up to ``today``;
    the estimate rests on them alone. ``final_revenue`` also counts later files,
    to show how good the estimate was. Sales after the month of ``today`` and
    files without an upload date in their path don't count as known.
    """
    this_month = 12 * today.year + today.month
    month = _months(F.col("sale_date"))
    upload = F.col("upload_date") if "upload_date" in sales.columns else upload_date()
    cells = (
        sales.where(F.col("revenue").isNotNull() & (month <= this_month))
        .groupBy(
            "category",
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
            (this_month - month).alias("age"),
            F.greatest(_months(upload) - month, F.lit(0)).alias("lag"),
            F.coalesce(upload <= F.lit(today), F.lit(False)).alias("known"),
        )
        .agg(exact_sum("revenue").alias("revenue"))
        .checkpoint()
    )
    months = cells.groupBy("category", "year", "month", "age").agg(
        exact_sum(F.when(F.col("known"), F.col("revenue"))).alias("known_revenue"), exact_sum("revenue").alias("final_revenue")
    )
    factor = F.coalesce("factor", F.lit(1.0))
    return (
        months.where("known_revenue is not null")
        .join(growth_factors(cells.where("known")), "age", "left")
        .select("category", "year", "month", "known_revenue", (F.col("known_revenue") * factor).alias("estimated_revenue"), "final_revenue")
    )
