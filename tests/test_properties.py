"""Invariants checked on generated inputs and on the small data set."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.tokens import whitespace_tokens
from tillroll.operators import marts
from tillroll.operators import transactions as tx
from tillroll.plans import transactions

TOKEN = st.text(alphabet="0123456789(),.SNAr", min_size=1, max_size=6)
GAP = st.text(alphabet=" \t", min_size=1, max_size=4)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tokens=st.lists(TOKEN, min_size=1, max_size=15), gaps=st.lists(GAP, min_size=16, max_size=16),
       lead=st.text(alphabet=" \t", max_size=3), trail=st.text(alphabet=" \t\r", max_size=3))
def test_whitespace_width_does_not_change_tokens(spark, tokens, gaps, lead, trail):
    line = lead + "".join(t + g for t, g in zip(tokens, gaps))[: -1 or None] + trail
    single = " ".join(tokens)
    df = spark.createDataFrame([(line,), (single,)], "v string")
    got = [r[0] for r in df.select(whitespace_tokens("v")).collect()]
    assert got[0] == got[1] == tokens


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(
    st.tuples(
        st.sampled_from(["A", "a", " A", None]),
        st.one_of(st.none(), st.integers(-5, 50)),
        st.one_of(st.none(), st.sampled_from([0.0, 0.01, 1.99, 10.5, 99.99])),
        st.sampled_from(["2024-01-15", "2024-02-29", "2023-02-29", " 2024-03-01", "", None, "03/01/2024"]),
    ),
    min_size=1, max_size=25,
))
def test_marts_agree_and_counts_cover_every_row(spark, rows):
    data = [(i, "p", c, q, p, d, "f.csv") for i, (c, q, p, d) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "id bigint, product string, category string, quantity int, unit_price double, sale_date string, "
        "source_file string"
    )
    monthly = tx.monthly_aggregate(df)
    assert monthly.agg(F.sum("transaction_count")).first()[0] == len(rows)
    by_cat = marts.sales_by_category(monthly).agg(F.sum("total_revenue"), F.sum("transaction_count")).first()
    over_time = marts.sales_over_time(monthly).agg(F.sum("total_revenue")).first()[0]
    want = sum(q * p for _, q, p, _ in rows if q is not None and p is not None)
    has_revenue = any(q is not None and p is not None for _, q, p, _ in rows)
    if has_revenue:
        assert by_cat[0] == pytest.approx(want) and over_time == pytest.approx(want)
    else:
        assert by_cat[0] is None and over_time is None
    assert by_cat[1] == len(rows)
    unplaced = tx.unplaced_rows(df).count()
    assert unplaced == sum(1 for c, q, p, d in rows if d is None or c is None or q is None or p is None
                           or d.strip() not in ("2024-01-15", "2024-02-29", "2024-03-01"))


def test_small_data_set_totals_are_consistent(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{data_dir}/retail_txns.parquet").count()
    monthly = transactions.monthly(spark, data_dir)
    assert monthly.agg(F.sum("transaction_count")).first()[0] == rows
    a = marts.sales_by_category(monthly).agg(F.sum("total_revenue")).first()[0]
    b = marts.sales_over_time(monthly).agg(F.sum("total_revenue")).first()[0]
    assert a == pytest.approx(b)
    files = transactions.transactions_file_counts(spark, data_dir).agg(F.sum("rows")).first()[0]
    assert files == rows


def test_repeated_raw_lines_do_not_change_curation(spark, data_root):
    from tillroll.plans.series import curate

    lines = spark.read.parquet(f"{data_root}/odd/grid_lines.parquet")
    once = sorted(map(tuple, curate(lines).collect()), key=str)
    twice = sorted(map(tuple, curate(lines.unionByName(lines)).collect()), key=str)
    assert once == twice and len(once) > 0
