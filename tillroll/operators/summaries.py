"""Small summaries of sales that can be added up over files and periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = ["category", "year", "month"]
SUMMARY_DDL = (
    "source_file STRING, category STRING, year INT, month INT, sales BIGINT, products BINARY, prices BINARY, priced BIGINT"
)
PRODUCT_BITS = 14  # 0.8 % standard error in the number of products
PRICE_ITEMS = 800  # ranks of prices are right to about 0.4 %


def summarise_files(sales: DataFrame) -> DataFrame:
    """One summary per sale file, category and sale month: the number of sales,
    a sketch of their products and one of their unit prices.

    ``sales`` are clean sales; those without a date don't count.
    """
    dated = sales.where(F.col("sale_date").isNotNull())
    return dated.groupBy("source_file", "category", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count("*").alias("sales"),
        F.hll_sketch_agg("product", PRODUCT_BITS).alias("products"),
        F.kll_sketch_agg_double("unit_price", PRICE_ITEMS).alias("prices"),
        F.count("unit_price").alias("priced"),
    )


def period_figures(summaries: DataFrame) -> DataFrame:
    """Sales, distinct products, median and 95th percentile of the unit price per
    category and month, and per category and year (``month`` null), from
    summaries alone."""
    whole_year = F.struct("year", F.lit(None).cast("int").alias("month"))
    periods = summaries.withColumn("period", F.explode(F.array(F.struct("year", "month"), whole_year)))
    merged = periods.groupBy("category", "period").agg(
        F.sum("sales").alias("sales"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products"),
        F.kll_merge_agg_double(F.when(F.col("priced") > 0, F.col("prices"))).alias("prices"),
        F.sum("priced").alias("priced"),
    )

    def price(share: float) -> Column:
        return F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(share)))

    return merged.select(
        "category", "period.*", "sales", "products", price(0.5).alias("median_price"), price(0.95).alias("p95_price")
    )
