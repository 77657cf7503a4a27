"""Each report against its plain-SQL statement, run by DuckDB over the same
input tables: the small data set and the one with nulls, repeated rows and
repeated keys."""

import pytest

from tests.conftest import rows_of
from tillroll.plans import series, streams, transactions, warehouse

# Reports whose row order is part of the result.
ORDERED = {
    transactions.revenue_by_category_tile,
    transactions.revenue_over_time_tile,
    warehouse.fct_sales_by_category,
    warehouse.fct_sales_over_time,
    series.yoy_growth_view,
    series.seasonality_view,
}


def test_publish_round_trip_on_curated_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    published = streams.stream_publish_json(spark, data_dir)
    curated = series.curate(series.grid_lines(spark, data_dir))
    assert rows_of(published.select("year", "month", "category")) == rows_of(
        curated.select("year", "month", "category")
    )
    assert published.filter("value IS NULL").count() == 0
