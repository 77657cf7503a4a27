"""Raw monthly grid files: one text file per series under dated snapshot folders
``<raw_root>/ingest_date=YYYY-MM-DD/<series>.csv|.txt``."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import GRID_LINE_SCHEMA

log = logging.getLogger("tillroll.sources.grid")


def number_lines(rows: DataFrame) -> DataFrame:
    """Add ``line_number`` (1-based, per file) to lines read with the line-based
    text source, without gathering any file into one task.

    ``rows`` carries ``file`` (``_metadata.file_path``), ``block``
    (``_metadata.file_block_start``) and ``seq`` (``monotonically_increasing_id``
    taken right after the scan). The text source reads each file split in
    order and assigns every line to exactly one split, and ``seq`` increases
    along a task's rows, so a line's number is the count of lines in earlier
    splits of its file plus its rank inside its split. The per-split table has
    one row per split; only it is windowed per file.
    """
    splits = rows.groupBy("file", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "block", "first_seq", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset")
    )
    return rows.join(offsets, ["file", "block"]).withColumn(
        "line_number", (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).cast("int")
    )


def _scan_lines(spark: SparkSession, reader_path: str, base_path: str | None, glob: str | None) -> DataFrame:
    reader = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("ignoreCorruptFiles", "true")
        .option("ignoreMissingFiles", "true")
    )
    if base_path:
        reader = reader.option("basePath", base_path)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(reader_path)
    return files.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        "value",
    )


def read_grid_files(
    spark: SparkSession,
    raw_root: str,
    ingest_date: str | None = None,
    root_label: str = "raw/mrts",
) -> DataFrame:
    """Lines of the ``.csv`` and ``.txt`` files sitting directly in the snapshot
    folders of ``raw_root``, as ``path, line_number, value, ingest_date``.

    * ``ingest_date`` (``YYYY-MM-DD``) reads only that snapshot folder.
    * Files that vanish or cannot be read are skipped; a missing root reads as
      no lines.
    * ``path`` is ``<root_label>/ingest_date=D/<file>``, the form the grid
      operators match.
    * Lines split on line feeds only, so a carriage return before it stays in
      the line's text. Files are read in splits like any text input.
    """
    folder = f"ingest_date={ingest_date}" if ingest_date else "ingest_date=*"
    try:
        rows = _scan_lines(spark, f"{raw_root.rstrip('/')}/{folder}/", raw_root, "*.{csv,txt}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            log.warning("no grid files under %s: %s", raw_root, err)
            return spark.createDataFrame([], GRID_LINE_SCHEMA)
        raise
    relative = F.regexp_extract(F.col("file"), r"(ingest_date=[^/]+/[^/]+)$", 1)
    path = F.concat(F.lit(root_label.rstrip("/") + "/"), relative)
    return number_lines(rows).select(
        path.alias("path"),
        "line_number",
        "value",
        F.try_to_date(F.regexp_extract(relative, r"^ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd").alias(
            "ingest_date"
        ),
    )


def read_landed_snapshots(
    spark: SparkSession,
    landing_root: str,
    root_label: str = "raw/mrts",
    extension: str = "txt",
) -> DataFrame:
    """Lines written by the landing job (``ingest_date=D/category=NAME/part-*``),
    as ``path, line_number, value, ingest_date`` with ``path`` labelled
    ``<root_label>/ingest_date=D/NAME.<extension>``, so curation reads either
    raw layout.

    A landed series may span several part files whose names follow line
    order; line numbers continue across them. Partition values are taken from
    the folder names as text, so a series named like a number keeps its exact
    spelling.
    """
    try:
        rows = _scan_lines(spark, landing_root, None, None)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], GRID_LINE_SCHEMA)
        raise

    def folder(key: str):
        raw = F.regexp_extract(F.col("file"), rf"/{key}=([^/]+)/", 1)
        return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))

    landed = rows.filter(F.col("file").rlike(r"/ingest_date=[^/]+/category=[^/]+/[^/]+$"))
    # Part files of one series follow line order by name: number lines within
    # each part, then continue across the parts of the same series.
    numbered = number_lines(landed).select(
        "file", folder("ingest_date").alias("day"), folder("category").alias("category"), "line_number", "value"
    )
    sizes = numbered.groupBy("file", "day", "category").agg(F.max("line_number").alias("n"))
    earlier = Window.partitionBy("day", "category").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_offset"))
    return numbered.join(offsets, "file").select(
        F.concat(F.lit(root_label.rstrip("/") + "/ingest_date="), "day", F.lit("/"), "category",
                 F.lit("." + extension)).alias("path"),
        (F.col("part_offset") + F.col("line_number")).cast("int").alias("line_number"),
        "value",
        F.try_to_date("day", "yyyy-MM-dd").alias("ingest_date"),
    )
