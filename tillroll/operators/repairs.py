"""Sales that look mistyped, and missing values that other sales can fill.

All functions take clean sales: each sale once, typed, with a real date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.common import bring_together

FAR_OFF = 10  # times the usual value, or one part in so many of it


def outliers(sales: DataFrame) -> DataFrame:
    """Sales whose quantity or unit price is more than ten times what their
    product usually has, or less than a tenth, with the reason.

    Usual values are exact medians over all of the product's sales, returns
    counted by their size. They are gathered as counts of different values
    before the shuffle, so a product with very many sales is no burden. Sales
    without a product and missing values are never far off.
    """
    units = F.abs(F.col("quantity").cast("long"))
    known = sales.where("product is not null")
    usual = known.groupBy("product").agg(
        F.percentile(units, 0.5).alias("usual_quantity"), F.percentile("unit_price", 0.5).alias("usual_price")
    )

    def far_off(value: Column, usual: str) -> Column:
        return F.coalesce((value > FAR_OFF * F.col(usual)) | (FAR_OFF * value < F.col(usual)), F.lit(False))

    quantity, price = far_off(units, "usual_quantity"), far_off(F.col("unit_price"), "usual_price")
    reason = F.when(quantity & price, "both").when(quantity, "quantity").when(price, "price")
    return (
        known.join(usual, "product")
        .where(quantity | price)
        .select("id", "product", "quantity", "unit_price", "revenue", "usual_quantity", "usual_price", reason.alias("reason"))
    )


def usual_categories(sales: DataFrame) -> DataFrame:
    """The most frequent category of each product's sales; of several, the first
    in code point order."""
    counts = sales.where("product is not null and category is not null").groupBy("product", "category").count()
    most = F.min(F.struct((-F.col("count")).alias("rank"), "category"))
    return counts.groupBy("product").agg(most["category"].alias("usual_category"))


def prices_by_day(sales: DataFrame) -> DataFrame:
    """The price that holds for each product on each day with a sale of it: that
    of the latest day with a price above 0 up to then, or else of the next one.
    Of several sales on one day, the greatest id tells the price.

    Sales are dealt out by product and day before they are compared, so that no
    task holds all that it has read. The window runs over a product's days, not
    its sales.
    """
    dated = sales.where("product is not null and sale_date is not null").select("product", "sale_date", "id", "unit_price")
    days = bring_together(dated, ["product", "sale_date"]).groupBy("product", "sale_date").agg(
        F.max_by("unit_price", F.when(F.col("unit_price") > 0, F.col("id"))).alias("price")
    )
    by_day = Window.partitionBy("product").orderBy("sale_date")
    before = F.last("price", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("price", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return days.select("product", "sale_date", F.coalesce(before, after).alias("day_price"))


def fill_gaps(sales: DataFrame) -> DataFrame:
    """``sales`` with missing categories and prices taken from other sales of the
    same product, and flags for what was filled.

    Filled values are never a source for others. Only sales with a gap are
    joined; all others pass as they are. ``sales`` is read several times and
    should be a stored table.
    """
    gap = F.col("product").isNotNull() & (F.col("category").isNull() | F.col("unit_price").isNull())
    filled = (
        sales.where(gap)
        .join(usual_categories(sales), "product", "left")
        .join(prices_by_day(sales), ["product", "sale_date"], "left")
    )
    whole = sales.where(~gap).select("*", F.lit(None).cast("string").alias("usual_category"), F.lit(None).cast("double").alias("day_price"))
    price = F.coalesce("unit_price", "day_price")
    return filled.unionByName(whole).select(
        "id",
        "product",
        F.coalesce("category", "usual_category").alias("category"),
        "quantity",
        price.alias("unit_price"),
        "sale_date",
        (F.col("quantity") * price).alias("revenue"),
        (F.col("category").isNull() & F.col("usual_category").isNotNull()).alias("category_filled"),
        (F.col("unit_price").isNull() & F.col("day_price").isNotNull()).alias("price_filled"),
    )
