import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import grid, series
from tillroll.plans.series import curate, land_snapshots, run_series_job, series_curation_one_snapshot
from tillroll.sinks import catalog
from tillroll.sources.grid import read_grid_files

# Grid files made up for the test: aligned runs of spaces, a suppressed cell,
# values on both bounds, an unfinished year, a seasonal factor block, a
# revision in a later snapshot, indentation with an extra token, a note file,
# an empty file and a staging copy that must be ignored.
FILES = {
    "raw/mrts/ingest_date=2024-01-05/retail_total.csv": [
        "RETAIL TOTAL",
        "YEAR  JAN   FEB   MAR   APR   MAY   JUN   JUL   AUG   SEP   OCT   NOV   DEC",
        "1991  1101  1102  1103  1104  1105  1106  1107  1108  1109  1110  1111  1112",
        "2022  2001  2002  2003  2004  2005  2006  2007  2008  2009  2010  2011  2012",
        "2023  3001  (S)   1000  10000000  3005  3006  3007  3008  3009  3010  3011  3012",
        "2024  4001  4002",
        "",
        "SEASONAL FACTORS",
        "2022  0.91  0.90  1.01  0.99  1.05  1.02  1.01  1.02  0.96  0.99  1.01  1.13",
    ],
    "raw/mrts/ingest_date=2024-02-05/retail_total.txt": [
        "2022 2101 2002 2003 2004 2005 2006 2007 2008 2009 2010 2011 2012",
    ],
    "raw/mrts/ingest_date=2024-02-05/motor_vehicle.csv": [
        "  2022  5001  5002  5003  5004  5005  5006  5007  5008  5009  5010  5011  5012  60078",
    ],
    "raw/mrts/ingest_date=2024-02-05/notes.md": ["2022 1 2 3 4 5 6 7 8 9 10 11 12 13"],
    "raw/mrts/ingest_date=2024-02-05/empty.csv": [""],
    "raw/mrts_staging/ingest_date=2024-02-05/retail_total.txt": [
        "2022 9999 9999 9999 9999 9999 9999 9999 9999 9999 9999 9999 9999",
    ],
}


def fixture_lines(spark):
    rows = []
    for path, lines in FILES.items():
        day = path.split("ingest_date=")[1][:10]
        for i, value in enumerate(lines, start=1):
            rows.append((path, i, value, day))
    return spark.createDataFrame(rows, "path string, line_number int, value string, ingest_date string").withColumn(
        "ingest_date", F.to_date("ingest_date")
    )


def keyed(df):
    return {(r.year, r.month, r.category): r for r in df.collect()}


def test_candidates_and_curation(spark):
    lines = fixture_lines(spark)
    assert grid.candidates(lines).count() == 45
    curated = keyed(curate(lines))
    assert len(curated) == 33
    assert curated[(2022, 1, "retail_total")].sales == 2101.0
    assert curated[(2022, 1, "retail_total")].date == "2022-01-01"
    assert (2023, 2, "retail_total") not in curated  # suppressed
    assert (2023, 3, "retail_total") not in curated  # at the lower bound
    assert (2023, 4, "retail_total") not in curated  # at the upper bound
    assert curated[(2022, 12, "motor_vehicle")].sales == 5012.0


def test_one_snapshot_and_partial_years(spark):
    lines = fixture_lines(spark)
    one = keyed(curate(lines.filter(F.col("ingest_date") == F.lit("2024-01-05").cast("date"))))
    assert len(one) == 21
    assert one[(2022, 1, "retail_total")].sales == 2001.0
    partial = keyed(curate(lines, allow_partial_year=True))
    assert len(partial) == 35
    assert partial[(2024, 2, "retail_total")].sales == 4002.0


def test_file_discovery_and_counts(spark):
    lines = fixture_lines(spark)
    files = {r.path: r for r in grid.discover_files(lines).collect()}
    assert set(files) == {
        "raw/mrts/ingest_date=2024-01-05/retail_total.csv",
        "raw/mrts/ingest_date=2024-02-05/retail_total.txt",
        "raw/mrts/ingest_date=2024-02-05/motor_vehicle.csv",
        "raw/mrts/ingest_date=2024-02-05/empty.csv",
    }
    assert files["raw/mrts/ingest_date=2024-02-05/retail_total.txt"].extension == "txt"
    counts = {r.path: (r.year_lines, r.candidate_rows) for r in grid.file_counts(lines).collect()}
    assert counts["raw/mrts/ingest_date=2024-01-05/retail_total.csv"] == (4, 21)
    assert counts["raw/mrts/ingest_date=2024-02-05/empty.csv"] == (0, 0)
    wide = grid.wide_rows(lines).filter(F.col("path").endswith("motor_vehicle.csv")).first()
    assert wide.year_token == "2022" and len(wide.month_tokens) == 12 and wide.month_tokens[-1] == "5012"


def test_cell_rejects_reasons(spark):
    rejects = {(r.line_number, r.month): r for r in grid.cell_rejects(fixture_lines(spark)).collect()
               if r.path.endswith("2024-01-05/retail_total.csv")}
    assert rejects[(5, 2)].reason == "not_a_number" and rejects[(5, 2)].token == "(S)"
    assert rejects[(5, 3)].reason == "sales_out_of_range"
    assert rejects[(5, 4)].reason == "sales_out_of_range"
    assert rejects[(3, 1)].reason == "year_out_of_range"
    assert rejects[(9, 1)].reason == "sales_out_of_range"  # a seasonal factor


def test_revision_audits(spark):
    cands = grid.candidates(fixture_lines(spark))
    won = keyed(series.latest_revision(cands))
    jan = won[(2022, 1, "retail_total")]
    assert jan.candidates == 2 and jan.ingest_date.isoformat() == "2024-02-05"
    history = {(r.category, r.year, r.month): r for r in series.revision_history(cands).collect()}
    h = history[("retail_total", 2022, 1)]
    assert (h.snapshots, h.distinct_values, h.first_sales, h.last_sales) == (2, 2, 2001.0, 2101.0)
    diff = {(r.category, r.year, r.month): r for r in series.snapshot_diff(cands).collect()}
    assert diff[("retail_total", 2022, 1)].change == "revised"
    assert diff[("retail_total", 2023, 1)].change == "removed"
    assert ("retail_total", 2022, 2) not in diff
    assert all(k[0] == "retail_total" for k in diff)  # motor_vehicle is new, not compared


def test_coverage_factors_and_gaps(spark):
    lines = fixture_lines(spark)
    coverage = {(r.ingest_date.isoformat(), r.category): (r.present, r.files)
                for r in series.series_coverage(grid.discover_files(lines), grid.snapshot_folders(lines)).collect()}
    assert coverage[("2024-01-05", "motor_vehicle")] == (False, 0)
    assert coverage[("2024-02-05", "motor_vehicle")] == (True, 1)
    assert len(coverage) == 2 * 3
    notes = spark.createDataFrame([("raw/mrts/ingest_date=2024-03-05/notes.md", 1, "late", None)], lines.schema)
    later = lines.union(notes)
    missing = series.series_coverage(grid.discover_files(later), grid.snapshot_folders(later)).where("ingest_date = '2024-03-05'")
    assert [r.present for r in missing.collect()] == [False] * 3
    factors = {(r.year, r.month): r.factor for r in series.seasonal_factors(lines).collect()}
    assert factors[(2022, 12)] == 1.13 and len(factors) == 12
    adjusted = keyed(series.seasonally_adjusted(curate(lines), series.seasonal_factors(lines)))
    assert adjusted[(2022, 1, "retail_total")].adjusted_sales == pytest.approx(2101 / 0.91)
    assert (2022, 1, "motor_vehicle") not in adjusted
    gaps = {r.category: r for r in series.gap_report(curate(lines)).collect()}
    assert gaps["retail_total"].first_month.isoformat() == "2022-01-01"
    assert gaps["retail_total"].last_month.isoformat() == "2023-12-01"
    assert (gaps["retail_total"].months_present, gaps["retail_total"].months_missing) == (21, 3)


# Curated rows for the views (made up for the test): a January reset, a
# missing month, a missing year, a zero base and a NULL sale.
CURATED = [
    ("A", 2022, 11, 2000.0), ("A", 2022, 12, 3000.0), ("A", 2023, 1, 2500.0), ("A", 2023, 2, 2750.0),
    ("A", 2023, 4, 2200.0), ("A", 2025, 1, 4000.0), ("B", 2022, 1, 0.0), ("B", 2023, 1, 0.0),
    ("B", 2023, 2, 1500.0), ("B", 2023, 3, None),
]


def curated_frame(spark):
    df = spark.createDataFrame(CURATED, "category string, year int, month int, sales double")
    return df.withColumn("date", F.date_format(F.make_date("year", "month", F.lit(1)), "yyyy-MM-dd"))


def _write_files(root):
    for path, lines in FILES.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + ("\n" if lines != [""] else ""))


def test_job_over_an_unfinished_year_alone(spark, tmp_dir):
    lines = fixture_lines(spark).filter(F.trim("value").startswith("2024"))
    assert run_series_job(spark, lines, f"{tmp_dir}/full", table=None).rows_written == 0
    assert run_series_job(spark, lines, f"{tmp_dir}/partial", table=None, allow_partial_year=True).rows_written == 2


def test_landing_writes_lines_in_order(spark, tmp_dir):
    lines = fixture_lines(spark)
    report = {(r.ingest_date.isoformat(), r.category): r for r in land_snapshots(lines, f"{tmp_dir}/land").collect()}
    assert report[("2024-01-05", "retail_total")].lines_written == 9
    assert report[("2024-01-05", "retail_total")].status == "written"
    landed = spark.read.option("lineSep", "\n").text(f"{tmp_dir}/land/ingest_date=2024-01-05/category=retail_total")
    assert [r.value for r in landed.collect()] == FILES["raw/mrts/ingest_date=2024-01-05/retail_total.csv"]
    dry = land_snapshots(lines, f"{tmp_dir}/dry", dry_run=True).collect()
    assert {r.status for r in dry} == {"dry_run"}
    assert not os.path.exists(f"{tmp_dir}/dry")


def test_seasonal_index_uses_complete_years(spark):
    rows = [("A", 2022, m, 100.0 + (m == 12) * 1100.0) for m in range(1, 13)] + [("A", 2023, 1, 5000.0)]
    curated = spark.createDataFrame(rows, "category string, year int, month int, sales double")
    index = {r.month: (r.seasonal_index, r.years) for r in series.seasonal_index(curated).collect()}
    mean = (11 * 100.0 + 1200.0) / 12
    assert index[12] == (pytest.approx(1200.0 / mean), 1)
    assert index[1] == (pytest.approx(100.0 / mean), 1)


def test_landed_snapshots_read_back_into_the_same_curation(spark, tmp_dir):
    from tillroll.sources.grid import read_landed_snapshots

    lines = fixture_lines(spark)
    land_snapshots(lines, f"{tmp_dir}/land")
    back = read_landed_snapshots(spark, f"{tmp_dir}/land")
    original = grid.with_grid_file(lines).select("ingest_date", "category", "line_number", "value")
    relabelled = grid.with_grid_file(back).select("ingest_date", "category", "line_number", "value")
    assert sorted(map(tuple, original.collect()), key=str) == sorted(map(tuple, relabelled.collect()), key=str)
    assert keyed(curate(back)).keys() == keyed(curate(lines)).keys()
    assert read_landed_snapshots(spark, f"{tmp_dir}/nothing").count() == 0


def test_candidate_bounds_are_parameters(spark):
    lines = fixture_lines(spark)
    wide = grid.Bounds(first_year=1900, last_year=2100, min_sales=0.5, max_sales=1e12)
    cands = grid.candidates(lines, bounds=wide)
    # 1991 and the bound values themselves now count, and so do the seasonal factors.
    assert cands.filter(F.col("year") == 1991).count() == 12
    assert cands.filter(F.col("sales") == 10000000.0).count() == 1
    assert cands.filter(F.col("sales") < 2).count() == 12
    assert curate(lines, bounds=wide).filter(F.col("year") == 1991).count() == 12


def test_line_numbers_survive_file_splits(spark, tmp_dir):
    from tillroll.sources.grid import read_grid_files

    # A long grid file made up for the test, with CR line endings on some lines.
    lines = [f"{1900 + i}  " + "  ".join(str(1000 + i * 12 + m) for m in range(12)) + ("\r" if i % 3 == 0 else "")
             for i in range(400)]
    folder = os.path.join(tmp_dir, "raw/mrts/ingest_date=2024-03-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "long_series.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = read_grid_files(spark, f"{tmp_dir}/raw/mrts")
        assert read.rdd.getNumPartitions() > 1
        got = {r.line_number: r.value for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i + 1: v for i, v in enumerate(lines)}


def test_partition_folders_use_plain_integers(spark, tmp_dir):
    out = f"{tmp_dir}/curated"
    run_series_job(spark, fixture_lines(spark), out, table=None)
    assert os.path.isdir(os.path.join(out, "year=2022", "month=1"))
    assert not os.path.exists(os.path.join(out, "year=2022", "month=01"))
    assert os.path.isdir(f"{out}_file_counts")


def test_run_without_rows_keeps_the_table(spark, data_root):
    before = series_curation_one_snapshot(spark, f"{data_root}/sf0.001").count()
    after = series_curation_one_snapshot(spark, f"{data_root}/sf0.001", ingest_date="1999-01-01")
    assert before > 0 and after.count() == before
