"""Series jobs and reports: raw grid lines -> curated monthly series table ->
views, revision audits and coverage reports.

The raw input is the line store of the grid files (``path, line_number, value,
ingest_date``), either the ``grid_lines`` table or the files themselves read
with :func:`tillroll.sources.grid.read_grid_files`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast, grid, growth, phases, series
from tillroll.operators.common import union_by_name
from tillroll.schemas import CURATED_PARTITION_COLUMNS, CURATED_SERIES_DDL
from tillroll.session import fresh_dir
from tillroll.sinks import catalog
from tillroll.sinks.files import land_text, write_parquet_replace, write_partitioned
from tillroll.sources.tables import read_table

log = logging.getLogger("tillroll.plans.series")

GRID_TABLE = "grid_lines"
CURATED_COLUMNS = ["category", "sales", "date", "year", "month"]
SERIES_DATABASE = "retail"
CURATED_TABLE = f"{SERIES_DATABASE}.retail_sales"


def grid_lines(spark: SparkSession, data_dir: str, ingest_date: str | None = None) -> DataFrame:
    """The raw line store; with ``ingest_date`` only that snapshot (the filter
    reaches the Parquet scan)."""
    lines = read_table(spark, data_dir, GRID_TABLE)
    if ingest_date:
        lines = lines.filter(F.col("ingest_date") == F.lit(ingest_date).cast("date"))
    return lines


def curate(
    lines: DataFrame,
    root: str = grid.DEFAULT_ROOT,
    allow_partial_year: bool = False,
    bounds: grid.Bounds = grid.DEFAULT_BOUNDS,
) -> DataFrame:
    """Curated rows (lazy): newest revision of every monthly figure."""
    return series.curated_rows(series.latest_revision(grid.candidates(lines, root, _least_tokens(allow_partial_year), bounds)))


def _least_tokens(allow_partial_year: bool) -> int:
    """Tokens that a year line needs: the year and one month, or all twelve."""
    return 2 if allow_partial_year else 13


# ---------------------------------------------------------------- the job


@dataclass
class SeriesRun:
    """What a series job run did: files found, rows written, table registered."""

    files_found: int
    rows_written: int
    table: str | None


def run_series_job(
    spark: SparkSession,
    lines: DataFrame,
    curated_root: str,
    table: str | None = CURATED_TABLE,
    root: str = grid.DEFAULT_ROOT,
    allow_partial_year: bool = False,
    bounds: grid.Bounds = grid.DEFAULT_BOUNDS,
) -> SeriesRun:
    """Curate every grid file in ``lines`` into the partitioned table at
    ``curated_root``.

    * The text is parsed once, into a dataset beside the table. The audit per
      file (year lines, usable rows), written there too and summarised in the
      log, and the curated rows both come from it.
    * With no usable row the run succeeds and leaves existing output untouched.
    * Otherwise the dataset is replaced with Snappy Parquet partitioned by
      year and month, the database and external table are created if absent
      and partitions are registered; a catalog failure only warns.
    """
    write_parquet_replace(grid.parsed_lines(lines, root, bounds, _least_tokens(allow_partial_year)), f"{curated_root}_parsed")
    parsed = spark.read.parquet(f"{curated_root}_parsed")
    write_parquet_replace(grid.parsed_file_counts(parsed), f"{curated_root}_file_counts")
    audit = spark.read.parquet(f"{curated_root}_file_counts")
    summary = audit.agg(
        F.count(F.lit(1)).alias("files"), F.sum("candidate_rows").alias("rows"),
        F.count(F.when(F.col("candidate_rows") == 0, 1)).alias("empty_files"),
    ).first()
    log.info("grid files found: %s, candidate rows: %s, files without usable rows: %s",
             summary["files"], summary["rows"], summary["empty_files"])
    log.info("rows of each file: %s_file_counts", curated_root)

    if not summary["rows"]:
        log.warning("no usable grid rows; %s left untouched", curated_root)
        return SeriesRun(int(summary["files"] or 0), 0, None)

    curated = series.curated_rows(series.latest_revision(grid.parsed_candidates(parsed)))
    written = Observation("written")
    write_partitioned(curated.observe(written, F.count(F.lit(1)).alias("rows")), curated_root, CURATED_PARTITION_COLUMNS)
    rows_written = int(written.get["rows"])
    log.info("curated rows written: %d", rows_written)

    registered = None
    if table:
        try:
            if "." in table:
                catalog.ensure_database(spark, table.split(".")[0])
            catalog.ensure_external_table(spark, table, CURATED_SERIES_DDL, curated_root, CURATED_PARTITION_COLUMNS)
            catalog.register_partitions(spark, table)
            registered = table
        except Exception as err:  # the data is written; registration is best effort
            log.warning("could not register %s: %s", table, err)
    return SeriesRun(int(summary["files"] or 0), rows_written, registered)


def curated_location(spark: SparkSession, name: str = "curated") -> str:
    """A new folder for one run's output under the session's lake."""
    return fresh_dir(spark, f"series/{name}")


def _run_into_table(
    spark: SparkSession, lines: DataFrame, table: str, name: str, allow_partial_year: bool = False
) -> DataFrame:
    """Run the series job into a fresh folder, then point ``table`` at it.

    The table changes only after rows were written, so a run without usable
    rows returns what it held before (no rows if it never existed). If the
    catalog fails, the written data is returned all the same. Older runs' files
    stay where they are.
    """
    location = curated_location(spark, name)
    run = run_series_job(spark, lines, location, table=None, allow_partial_year=allow_partial_year)
    try:
        catalog.ensure_database(spark, table.split(".")[0])
        if run.rows_written:
            spark.sql(f"DROP TABLE IF EXISTS {catalog.quote(table)}")
        catalog.ensure_external_table(spark, table, CURATED_SERIES_DDL, location, CURATED_PARTITION_COLUMNS)
        catalog.register_partitions(spark, table)
        return spark.table(table).select(*CURATED_COLUMNS)
    except Exception as err:
        log.warning("could not register %s: %s", table, err)
        written = spark.read.schema(CURATED_SERIES_DDL)
        rows = written.parquet(location) if run.rows_written else spark.createDataFrame([], CURATED_SERIES_DDL)
        return rows.select(*CURATED_COLUMNS)


def _refresh_curated(spark: SparkSession, data_dir: str) -> str:
    """Run the whole series job over every snapshot; returns the table name."""
    _run_into_table(spark, grid_lines(spark, data_dir), CURATED_TABLE, "curated")
    return CURATED_TABLE


def series_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole series job over every snapshot; returns the curated table."""
    return _run_into_table(spark, grid_lines(spark, data_dir), CURATED_TABLE, "curated")


def series_curation_one_snapshot(spark: SparkSession, data_dir: str, ingest_date: str = "2024-06-07") -> DataFrame:
    """Series job reading only the snapshot folder of ``ingest_date``."""
    table = f"{SERIES_DATABASE}.retail_sales_one_snapshot"
    return _run_into_table(spark, grid_lines(spark, data_dir, ingest_date), table, "curated_one_snapshot")


def series_curation_partial_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows when unfinished years also yield their leading months."""
    return curate(grid_lines(spark, data_dir), allow_partial_year=True).select(*CURATED_COLUMNS)


# ---------------------------------------------------------------- parsing stages


def series_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid files a curation run reads, with snapshot date and series."""
    return grid.discover_files(grid_lines(spark, data_dir))


def grid_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year lines as a year token and twelve month tokens."""
    return grid.wide_rows(grid_lines(spark, data_dir))


def grid_unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve typed monthly rows per year line, before any filter."""
    return grid.unpivot_months(grid_lines(spark, data_dir)).select(
        "path", "line_number", "category", "year", "month", "sales"
    )


def grid_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month cells that do not become candidates, written beside the curated
    table and read back."""
    out = curated_location(spark, "curated_cell_rejects")
    write_parquet_replace(grid.cell_rejects(grid_lines(spark, data_dir)), out)
    return spark.read.parquet(out).select("path", "line_number", "month", "token", "reason")


def series_candidates_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable monthly figure of every snapshot, with lineage."""
    return grid.candidates(grid_lines(spark, data_dir))


def series_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid file: year lines and usable monthly rows."""
    return grid.file_counts(grid_lines(spark, data_dir))


# ---------------------------------------------------------------- audits


def series_winning_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated figures with the snapshot file each came from."""
    return series.latest_revision(grid.candidates(grid_lines(spark, data_dir)))


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest published value of each figure across snapshots."""
    return series.revision_history(grid.candidates(grid_lines(spark, data_dir)))


def series_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each snapshot added, revised or removed against the previous one."""
    return series.snapshot_diff(grid.candidates(grid_lines(spark, data_dir)))


def snapshot_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and known series: present or missing."""
    lines = grid_lines(spark, data_dir)
    return series.series_coverage(grid.discover_files(lines), grid.snapshot_folders(lines))


def seasonal_factors_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published seasonal factors per series and month, newest snapshot winning."""
    return series.seasonal_factors(grid_lines(spark, data_dir))


def seasonally_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated sales divided by the published seasonal factor."""
    lines = grid_lines(spark, data_dir)
    return series.seasonally_adjusted(curate(lines), series.seasonal_factors(lines))


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: curated span and months missing inside it."""
    return series.gap_report(curate(grid_lines(spark, data_dir)))


def series_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal index per series and calendar month from complete curated years."""
    return series.seasonal_index(curate(grid_lines(spark, data_dir)))


def series_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total curated sales per year and series, with the months summed."""
    return growth.yearly_totals(curate(grid_lines(spark, data_dir)), "sales", total="total_sales")


# ---------------------------------------------------------------- views


# Growth in percent against ``prior``, halves rounded away from zero.
GROWTH_SQL = "round(try_divide(100D * ({now} - {prior}), nullif({prior}, 0D)), 2)"

VIEW_SQL = {
    "retail_sales_monthly": """
        SELECT year, month, category, sales, date, sales * 1e6D AS sales_dollars
        FROM {table} WHERE year IS NOT NULL AND month IS NOT NULL AND sales > 0""",
    "retail_sales_yoy_growth": """
        SELECT *, """ + GROWTH_SQL.format(now="total_sales", prior="prior_year_sales") + """ AS yoy_growth_pct
        FROM (
            SELECT year, category, sum(sales) AS total_sales,
                if(category IS NULL, NULL, max(sum(sales)) OVER (
                    PARTITION BY category ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
                )) AS prior_year_sales
            FROM {table} WHERE year IS NOT NULL AND sales IS NOT NULL GROUP BY year, category
        )
        ORDER BY year DESC, category NULLS LAST""",
    "retail_sales_seasonality": """
        SELECT *, """ + GROWTH_SQL.format(now="sales", prior="prev_month_sales") + """ AS mom_growth_pct
        FROM (
            SELECT year, month, category, sales, lag(sales) OVER (PARTITION BY category, year ORDER BY month) AS prev_month_sales
            FROM {table} WHERE year IS NOT NULL AND month IS NOT NULL AND sales IS NOT NULL
        )
        ORDER BY year DESC, month DESC, category NULLS LAST""",
}


# Sales from January to each month against the same months a year earlier. Only
# months present in both years count.
YEAR_TO_DATE_SQL = """
    SELECT *, """ + GROWTH_SQL.format(now="ytd_sales", prior="prior_ytd_sales") + """ AS ytd_growth_pct
    FROM (
        SELECT year, month, category, CAST(count(year_ago) OVER so_far AS INT) AS months_compared,
            sum(if(year_ago IS NULL, NULL, sales)) OVER so_far AS ytd_sales, sum(year_ago) OVER so_far AS prior_ytd_sales
        FROM (
            SELECT *, max(sales) OVER (
                PARTITION BY category, month ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
            ) AS year_ago
            FROM {table}
        )
        WINDOW so_far AS (PARTITION BY category, year ORDER BY month)
    )"""


def series_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named view: sales of the year so far against the same months a year
    earlier, unfinished years included."""
    table = f"{SERIES_DATABASE}.retail_sales_partial_years"
    _run_into_table(spark, grid_lines(spark, data_dir), table, "curated_partial_years", allow_partial_year=True)
    view = f"{SERIES_DATABASE}.retail_sales_year_to_date"
    catalog.replace_view(spark, view, YEAR_TO_DATE_SQL.format(table=catalog.quote(table)))
    return spark.table(view)


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' next twelve months, and the same method tried on its latest
    twelve known months."""
    return forecast.forecast_series(curate(grid_lines(spark, data_dir), allow_partial_year=True))


def series_growth_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' history split into phases of steady year-over-year growth."""
    return phases.growth_phases(curate(grid_lines(spark, data_dir), allow_partial_year=True))


def create_series_views(spark: SparkSession, table: str = CURATED_TABLE) -> DataFrame:
    """Create or replace the three named views over ``table`` in its database;
    returns one row per view with its row count."""
    prefix = f"{table.rpartition('.')[0] or 'default'}."
    counted = []
    for name, query in VIEW_SQL.items():
        catalog.replace_view(spark, prefix + name, query.format(table=catalog.quote(table)))
        counted.append(spark.table(prefix + name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows"))
    return union_by_name(counted)


def series_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the curated table, then create or replace its three views."""
    return create_series_views(spark, _refresh_curated(spark, data_dir))


def _view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    create_series_views(spark, _refresh_curated(spark, data_dir))
    return spark.table(f"{SERIES_DATABASE}.{name}")


def monthly_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named view: curated rows with positive sales and the value in dollars."""
    return _view(spark, data_dir, "retail_sales_monthly")


def yoy_growth_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named view: year-over-year growth per series, latest year first."""
    return _view(spark, data_dir, "retail_sales_yoy_growth")


def seasonality_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named view: month-over-month growth per series, latest month first."""
    return _view(spark, data_dir, "retail_sales_seasonality")


# ---------------------------------------------------------------- catalog


def curated_partition_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated table in the catalog with every year/month partition registered;
    one row per partition with its row count."""
    table = _refresh_curated(spark, data_dir)
    catalog.register_partitions(spark, table)
    return catalog.partition_rows(spark, table, CURATED_PARTITION_COLUMNS)


def curated_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table definition discovered from the curated dataset's files."""
    table = _refresh_curated(spark, data_dir)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()["data_type"]
    discovered = f"{SERIES_DATABASE}.retail_sales_discovered"
    spark.sql(f"DROP TABLE IF EXISTS {discovered}")
    return catalog.discover_table(spark, discovered, location, CURATED_PARTITION_COLUMNS)


# ---------------------------------------------------------------- landing


def land_snapshots(lines: DataFrame, landing_root: str, root: str = grid.DEFAULT_ROOT, dry_run: bool = False) -> DataFrame:
    """Write each grid file's lines, unchanged and in order, as text under
    ``ingest_date=D/category=NAME`` (only those partitions are replaced).
    Returns per (ingest_date, category) the lines written and a status;
    a dry run writes nothing."""
    files = grid.with_grid_file(lines, root).select("path", "line_number", "ingest_date", "category", "value")
    if not dry_run:
        land_text(files, landing_root)
    status = "dry_run" if dry_run else "written"
    return files.groupBy("ingest_date", "category").agg(F.count(F.lit(1)).alias("lines_written")).withColumn(
        "status", F.lit(status)
    )


def series_snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every grid file's text by ingest date and series; report per series."""
    return land_snapshots(grid_lines(spark, data_dir), curated_location(spark, "landing"))


def raw_text_table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw text file of every snapshot, notes included, as one catalog
    table of lines; per snapshot its files and the lines that the table returns."""
    table, location = f"{SERIES_DATABASE}.raw_text", curated_location(spark, "raw_text")
    lines = grid_lines(spark, data_dir).where(F.col("path").rlike(f"^{grid.DEFAULT_ROOT}/ingest_date=[^/]+/"))
    land_text(lines, location, by=("ingest_date",))
    catalog.ensure_database(spark, SERIES_DATABASE)
    spark.sql(f"DROP TABLE IF EXISTS {catalog.quote(table)}")  # it points at an earlier run's folder
    catalog.discover_text_table(spark, table, location)
    files = lines.groupBy("ingest_date").agg(F.countDistinct("path").alias("files"))
    return files.join(spark.table(table).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("lines")), "ingest_date")
