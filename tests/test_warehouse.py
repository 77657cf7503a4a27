import pytest
from pyspark.sql import functions as F

from tillroll.plans.warehouse import LOADED_TABLE, build_marts, load_full_refresh

AGG = "category string, total_quantity bigint, total_revenue double, transaction_count bigint, year int, month int"


def aggregate(spark, extra=()):
    rows = [("Home", 53, 874.47, 3, 2024, 1), ("Books", 19, 224.81, 2, 2024, 1), (None, 1, None, 1, None, None)]
    # Columns arrive in the order the aggregate writes them, not the table's.
    return spark.createDataFrame(rows + list(extra), AGG).select(
        "category", "year", "month", "total_quantity", "total_revenue", "transaction_count"
    )


def test_load_by_name_twice_and_marts(spark):
    load_full_refresh(spark, aggregate(spark))
    loaded = load_full_refresh(spark, aggregate(spark))
    assert loaded.count() == 3
    assert dict(loaded.dtypes)["year"] == "smallint"
    home = loaded.filter(F.col("category") == "Home").first()
    assert (home.total_quantity, home.transaction_count, home.year) == (53, 3, 2024)
    build_marts(spark)
    by_cat = spark.table("analytics.fct_sales_by_category").collect()
    assert {r.category for r in by_cat} == {"Home", "Books", None}
    assert spark.table("analytics.fct_sales_over_time").count() == 2
    assert spark.table("raw.stg_sales").count() == 3


@pytest.mark.parametrize(
    "bad",
    [("x" * 65, 1, 1.0, 1, 2024, 1), ("ok", 1, 1.0, 1, 40000, 1), ("ok", 1, 1.0, 1, 2024, 99999)],
)
def test_refused_load_leaves_previous_rows(spark, bad):
    load_full_refresh(spark, aggregate(spark))
    with pytest.raises(ValueError):
        load_full_refresh(spark, aggregate(spark, [bad]))
    assert spark.table(LOADED_TABLE).count() == 3
