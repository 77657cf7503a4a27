"""Curating monthly series from grid candidates, and the audits around it.

Revision resolution ("newest snapshot wins") is a hash aggregation of
``max(struct(ingest_date, path, sales))`` per key: it is combined map-side, so
the shuffle carries at most one row per key and task, and a key published in
every snapshot is no hotter than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import first_of_month, month_start_text, strip_edges
from tillroll.functions.numbers import decimal_or_null
from tillroll.functions.tokens import YEAR_TOKEN_PATTERN, whitespace_tokens
from tillroll.operators.grid import DEFAULT_ROOT, MONTHS, month_tokens, with_grid_file

SERIES_KEY = ("year", "month", "category")


def latest_revision(cands: DataFrame) -> DataFrame:
    """One row per (year, month, category): the candidate with the newest
    ingest date, then the greatest path, then the greatest sales, plus how many
    candidates the key had."""
    won = cands.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("ingest_date", "path", "sales")).alias("winner"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return won.select(
        "year",
        "month",
        "category",
        F.col("winner.sales").alias("sales"),
        F.col("winner.ingest_date").alias("ingest_date"),
        F.col("winner.path").alias("path"),
        "candidates",
    )


def curated_rows(won: DataFrame) -> DataFrame:
    """The curated table's columns: ``category, sales, date, year, month``."""
    return won.select("category", "sales", month_start_text("year", "month").alias("date"), "year", "month")


def per_snapshot_values(cands: DataFrame) -> DataFrame:
    """One value per (ingest_date, category, year, month): greatest path, then
    greatest sales."""
    return cands.groupBy("ingest_date", "category", "year", "month").agg(
        F.max(F.struct("path", "sales")).getField("sales").alias("sales")
    )


def revision_history(cands: DataFrame) -> DataFrame:
    """How each monthly figure changed across snapshots."""
    values = per_snapshot_values(cands)
    return values.groupBy("category", "year", "month").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.countDistinct("sales").alias("distinct_values"),
        F.min(F.struct("ingest_date", "sales")).alias("first"),
        F.max(F.struct("ingest_date", "sales")).alias("last"),
    ).select(
        "category",
        "year",
        "month",
        "snapshots",
        "distinct_values",
        F.col("first.ingest_date").alias("first_ingest_date"),
        F.col("first.sales").alias("first_sales"),
        F.col("last.ingest_date").alias("last_ingest_date"),
        F.col("last.sales").alias("last_sales"),
    )


def snapshot_dates(df: DataFrame):
    """Sorted array of the distinct snapshot dates in ``df``, as a scalar
    subquery: evaluated once (a partial distinct per task, then one small
    merge) and attached to rows without a join. It holds one entry per
    publication, not per data row."""
    return df.select(F.array_sort(F.collect_set("ingest_date"))).scalar()


def snapshot_diff(cands: DataFrame) -> DataFrame:
    """Figures each snapshot added, revised or removed relative to the previous
    snapshot date, over series present in both.

    Every figure counts once as the new value of its own date and once as the
    old value of the date that follows, found by position in the sorted array
    of snapshot dates. One aggregation then brings both values together. A
    series is present in both snapshots when its rows of a date hold a new and
    an old value; that window spans one series of one snapshot.
    """
    dates = snapshot_dates(cands)
    own = F.col("ingest_date")
    value = F.struct("path", "sales")
    nothing = F.lit(None).cast("struct<path:string,sales:double>")
    following = F.get(dates, F.array_position(dates, own).cast("int"))
    sides = F.array(
        F.struct(own.alias("date"), nothing.alias("old"), value.alias("new")),
        F.struct(following.alias("date"), value.alias("old"), nothing.alias("new")),
    )
    figures = (
        cands.select("category", "year", "month", F.inline(sides))
        .where(F.col("date").isNotNull())
        .groupBy("date", "category", "year", "month")
        .agg(F.max("old")["sales"].alias("old_sales"), F.max("new")["sales"].alias("new_sales"))
    )
    series = Window.partitionBy("date", "category")
    in_both = (F.count("old_sales").over(series) > 0) & (F.count("new_sales").over(series) > 0)
    change = (
        F.when(F.col("old_sales").isNull(), "added")
        .when(F.col("new_sales").isNull(), "removed")
        .when(F.col("old_sales") != F.col("new_sales"), "revised")
    )
    return (
        figures.withColumn("in_both", in_both)
        .withColumn("change", change)
        .where(F.col("in_both") & F.col("change").isNotNull())
        .select(F.col("date").alias("ingest_date"), "category", "year", "month", "change", "old_sales", "new_sales")
    )


def series_coverage(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot date and known series: whether the snapshot has a file for
    it and how many. ``snapshots`` has the ``ingest_date`` of every snapshot,
    also of those without any grid file.

    The output is by definition every (snapshot date, series) pair: each known
    series explodes the sorted array of snapshot dates (one entry per
    publication), and the file counts join on the full key.
    """
    counts = files.groupBy("ingest_date", "category").agg(F.count(F.lit(1)).alias("files"))
    dates = snapshot_dates(snapshots)
    grid = files.select("category").distinct().select("category", F.explode(dates).alias("ingest_date"))
    return grid.join(counts, ["ingest_date", "category"], "left").select(
        "ingest_date",
        "category",
        F.col("files").isNotNull().alias("present"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
    )


SEASONAL_FACTORS_MARKER = "SEASONAL FACTORS"


def seasonal_factors(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Published seasonal factors per (category, year, month), newest snapshot
    (then greatest path) winning.

    Factor lines are year-like lines after a file's ``SEASONAL FACTORS`` line.
    The marker's line number is found per file and joined back on the path
    (one row per file on the small side; adaptive execution splits a hot file).
    """
    files = with_grid_file(lines, root)
    markers = (
        files.filter(strip_edges("value") == SEASONAL_FACTORS_MARKER)
        .groupBy("path")
        .agg(F.min("line_number").alias("marker_line"))
    )
    tokens = whitespace_tokens("value")
    factor_lines = files.withColumn("tokens", tokens).filter(
        (F.size("tokens") >= 13) & F.get(F.col("tokens"), 0).rlike(YEAR_TOKEN_PATTERN)
    )
    after = factor_lines.join(markers, "path").filter(F.col("line_number") > F.col("marker_line"))
    cells = after.select(
        "path",
        "ingest_date",
        "category",
        F.get(F.col("tokens"), 0).try_cast("int").alias("year"),
        F.posexplode(month_tokens(F.col("tokens"))).alias("pos", "token"),
    ).select(
        "path", "ingest_date", "category", "year", (F.col("pos") + 1).cast("int").alias("month"),
        decimal_or_null("token").alias("factor"),
    ).filter(F.col("factor").isNotNull())
    return cells.groupBy("category", "year", "month").agg(
        F.max(F.struct("ingest_date", "path", "factor")).getField("factor").alias("factor")
    )


def seasonally_adjusted(curated: DataFrame, factors: DataFrame) -> DataFrame:
    """Sales divided by the same series' factor for the month; months without a
    factor, or with a zero factor, are left out."""
    usable = factors.filter(F.col("factor") != 0)
    return curated.join(usable, ["year", "month", "category"]).select(
        "year", "month", "category", "sales", "factor", (F.col("sales") / F.col("factor")).alias("adjusted_sales")
    )


def gap_report(curated: DataFrame) -> DataFrame:
    """Per series: first and last curated month, months present and months
    missing inside that span."""
    index = F.col("year") * MONTHS + F.col("month") - 1
    spans = curated.groupBy("category").agg(
        F.min(index).alias("first_index"),
        F.max(index).alias("last_index"),
        F.count(F.lit(1)).alias("months_present"),
    )

    def month_of(idx):
        return first_of_month(F.floor(F.col(idx) / MONTHS).cast("int"), (F.col(idx) % MONTHS + 1).cast("int"))

    return spans.select(
        "category",
        month_of("first_index").alias("first_month"),
        month_of("last_index").alias("last_month"),
        "months_present",
        (F.col("last_index") - F.col("first_index") + 1 - F.col("months_present")).cast("long").alias("months_missing"),
    )


def monthly_clean(curated: DataFrame) -> DataFrame:
    """Complete rows with positive sales, plus the value in dollars."""
    return curated.filter(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("sales").isNotNull() & (F.col("sales") > 0)
    ).select("year", "month", "category", "sales", "date", (F.col("sales") * F.lit(1e6)).alias("sales_dollars"))


def seasonal_index(curated: DataFrame) -> DataFrame:
    """Per series and calendar month, how far the month runs above or below
    its year: the average over complete years (all twelve months curated) of
    ``sales / mean monthly sales of that year``, with the number of years used.

    The yearly means come from one aggregation per (series, year) joined back
    on that key; both sides are per-month-sized, not per-row.
    """
    yearly = curated.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("months"), F.avg("sales").alias("year_mean")
    ).filter((F.col("months") == MONTHS) & (F.col("year_mean") != 0))
    ratios = curated.join(yearly, ["category", "year"]).select(
        "category", "month", (F.col("sales") / F.col("year_mean")).alias("ratio")
    )
    return ratios.groupBy("category", "month").agg(
        F.avg("ratio").alias("seasonal_index"), F.count(F.lit(1)).alias("years")
    )
