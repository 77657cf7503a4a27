"""Sale-row operators: revenue, sale period, monthly aggregate and audits.

All of them are narrow projections or hash aggregations with map-side partial
aggregation, so a hot product or category is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_in_path, first_of_month, sale_day, strict_iso_date
from tillroll.functions.numbers import exact_sum
from tillroll.operators.common import bring_together, keep_where

GROUP_KEYS = ("category", "year", "month")


def with_revenue(txns: DataFrame) -> DataFrame:
    """``revenue = quantity * unit_price``, unrounded; NULL if either is NULL."""
    return txns.withColumn("revenue", F.col("quantity") * F.col("unit_price"))


def with_sale_period(txns: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """``year`` and ``month`` of the sale date; NULL when the date does not parse
    as a trimmed ``yyyy-MM-dd`` calendar date. Rows are never dropped."""
    with_day = txns.withColumn("_sale_day", strict_iso_date(date_col))
    return (
        with_day.withColumn("year", F.year("_sale_day"))
        .withColumn("month", F.month("_sale_day"))
        .drop("_sale_day")
    )


def monthly_aggregate(txns: DataFrame, *by: str) -> DataFrame:
    """Quantity, revenue and row count per exact category text and sale month,
    and per column named in ``by``.

    NULL categories and unparseable dates form their own groups; the count
    includes rows with NULL measures, so counts add up to the input rows.
    """
    rows = with_sale_period(with_revenue(txns.select(*by, "category", "quantity", "unit_price", "sale_date")))
    return rows.groupBy(*by, *GROUP_KEYS).agg(
        F.sum("quantity").alias("total_quantity"),
        exact_sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def merge_monthly_aggregates(aggregates: DataFrame) -> DataFrame:
    """Add up monthly aggregates of disjoint row sets (NULL keys match NULL keys)."""
    return aggregates.groupBy(*GROUP_KEYS).agg(
        F.sum("total_quantity").alias("total_quantity"),
        exact_sum("total_revenue").alias("total_revenue"),
        F.sum("transaction_count").alias("transaction_count"),
    )


def drop_exact_repeats(txns: DataFrame) -> DataFrame:
    """One row per sale id; rows sharing an id are identical copies.

    Copies are rare, so rows are brought together first and compared once,
    rather than sorted by the task that reads them as well.
    """
    return bring_together(txns, ["id"]).dropDuplicates(["id"])


def upload_date(source_file: Column | str = "source_file") -> Column:
    """Upload day of a sale file, from its ``upload_date=YYYY-MM-DD`` folder."""
    return date_in_path(source_file, "upload_date")


def file_counts(txns: DataFrame) -> DataFrame:
    """Load audit per sale file: rows, distinct ids and rows without a usable date."""
    undated = strict_iso_date("sale_date").isNull()
    return txns.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.when(undated, 1)).alias("undated_rows"),
    ).select("source_file", upload_date().alias("upload_date"), "rows", "distinct_ids", "undated_rows")


def months_touched_by_file(txns: DataFrame) -> DataFrame:
    """Sale months each file's rows fall in, with a flag for months that were
    already over when the file was uploaded (late rows)."""
    rows = with_sale_period(txns.select("source_file", "sale_date"))
    counted = rows.groupBy("source_file", "year", "month").agg(F.count(F.lit(1)).alias("rows"))
    upload_month = F.trunc(upload_date(), "month")
    sale_month = first_of_month("year", "month")
    return counted.select(
        "source_file",
        "year",
        "month",
        "rows",
        F.when(sale_month.isNotNull() & upload_month.isNotNull(), sale_month < upload_month).alias("late"),
    )


# Reasons a sale row cannot be placed in a month or carries no revenue, in the
# order they are checked.
UNPLACED_REASONS = ("date_missing", "date_unparseable", "quantity_missing", "price_missing", "category_missing")


def unplaced_rows(txns: DataFrame) -> DataFrame:
    """Rows with a problem and the first reason that applies."""
    reason = (
        F.when(F.col("sale_date").isNull(), "date_missing")
        .when(strict_iso_date("sale_date").isNull(), "date_unparseable")
        .when(F.col("quantity").isNull(), "quantity_missing")
        .when(F.col("unit_price").isNull(), "price_missing")
        .when(F.col("category").isNull(), "category_missing")
    )
    with_reason = txns.select("id", "source_file", "sale_date", "quantity", "unit_price", "category").withColumn(
        "reason", reason
    )
    return keep_where(with_reason, F.col("reason").isNotNull(), ("id", "source_file", "sale_date", "reason"))


# Characters ignored when comparing category spellings: white space and the
# no-break space.
SPELLING_SPACE_CHARS = " \t\n\r\f\u000b\u00a0"


def one_spelling(category: Column | str) -> Column:
    """The category without outer spaces, in lower case."""
    c = F.col(category) if isinstance(category, str) else category
    return F.lower(F.trim(c, F.lit(SPELLING_SPACE_CHARS)))


def typed_sales(txns: DataFrame) -> DataFrame:
    """Sale rows with one spelling per category (NULL if blank), a real date and
    their revenue. No row is left out for a value that is missing."""
    return txns.select(
        "id",
        "product",
        F.nullif(one_spelling("category"), F.lit("")).alias("category"),
        "quantity",
        "unit_price",
        sale_day("sale_date").alias("sale_date"),
        (F.col("quantity") * F.col("unit_price")).alias("revenue"),
        "source_file",
    )


def clean_sales(txns: DataFrame) -> DataFrame:
    """Each sale once, as :func:`typed_sales` gives it.

    Sales are typed before copies meet, so that dates are read once per row,
    however often a query uses them.
    """
    return drop_exact_repeats(typed_sales(txns))


def clean_sales_by_month(txns: DataFrame) -> DataFrame:
    """:func:`clean_sales` with ``year`` and ``month`` of the sale, in their order.

    Copies of a sale share its month, so one shuffle serves both to find them
    and to bring months together.
    """
    order = ["year", "month", "id"]
    by_month = typed_sales(txns).withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})
    return bring_together(by_month, order, in_order=True).dropDuplicates(order)


def product_ranking(sales: DataFrame) -> DataFrame:
    """Every product's quantity and revenue within its year and category, its
    rank by revenue (equal revenues share one) and its share of the total.

    ``sales`` are clean sales; those without a date or a revenue do not count.
    They are summed per product before the window, which holds products only.
    """
    products = (
        sales.where(F.col("sale_date").isNotNull() & F.col("revenue").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), "category", "product")
        .agg(F.sum("quantity").alias("quantity"), F.round(exact_sum("revenue"), 2).alias("revenue"))
    )
    group = Window.partitionBy("year", "category")
    total = F.sum(F.col("revenue").cast("decimal(38,2)")).over(group).cast("double")
    return products.select(
        "year",
        "category",
        "product",
        "quantity",
        "revenue",
        F.rank().over(group.orderBy(F.col("revenue").desc())).cast("long").alias("revenue_rank"),
        F.try_divide("revenue", F.nullif(total, F.lit(0.0))).alias("revenue_share"),
    )


def category_spellings(txns: DataFrame) -> DataFrame:
    """Category texts that share a canonical form (trimmed of white space and
    no-break spaces, lower case) with other texts: one row per text with its
    canonical form, rows, and how many texts share the form. NULL categories
    are left out."""
    texts = (
        txns.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", one_spelling("category"))
    )
    variants = texts.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        texts.join(variants, "canonical")
        .filter(F.col("spellings") > 1)
        .select("canonical", "category", "rows", "spellings")
    )
