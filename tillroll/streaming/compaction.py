"""Merging the small files that a long-running stream leaves behind.

Every batch adds at least one file to each month it touches. A merge rewrites
the months that have grown into few files beside the stream's own output, which
stays as it is. Readers use a view: the merged months, and the batches that
arrived since. Replacing the view is the one step that takes effect, so a run
that fails before it leaves readers with what they had, and the stream can go on
writing all the while.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.messages import RECORD_COLUMNS
from tillroll.schemas import STREAM_RECORD_DDL
from tillroll.sinks.catalog import ensure_database, ensure_external_table, quote

FILE_BYTES = 128 << 20
MONTH = ["year", "month"]
COLUMNS = ", ".join(RECORD_COLUMNS)


def _files(rows: DataFrame) -> DataFrame:
    """Rows, files and bytes of each month, and a folder that holds one of its
    files. Large files are read, and so counted, in several blocks."""
    place = [F.input_file_name().alias("file"), F.input_file_block_start().alias("start"), F.input_file_block_length().alias("bytes")]
    blocks = rows.select(*MONTH, *place).groupBy(*MONTH, "file", "start", "bytes").agg(F.count("*").alias("rows"))
    files = blocks.groupBy(*MONTH, "file").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    folder = F.regexp_replace(F.min("file"), "/[^/]*$", "").alias("folder")
    return files.groupBy(*MONTH).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"), folder)


def _merged(spark: SparkSession, view: str) -> tuple[int, str | None]:
    """Arrival time up to which ``view`` reads merged files, and their table."""
    if not spark.catalog.tableExists(view):
        return -1, None
    properties = dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES {quote(view)}").collect()))
    return int(properties["merged.until"]), properties["merged.table"]


def merge_small_files(
    spark: SparkSession, output_path: str, merged_root: str, view: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Merge what the ingest has written to ``output_path`` since the last merge,
    and let ``view`` (``database.name``) read the result.

    A month is written anew only if batches have arrived for it; it then has a
    file for each ``file_bytes``, and never more than before. Returns per month
    ``rows, files_before, files_after`` as a reader of the view meets them.
    Without new batches nothing changes. Files of earlier merges stay in
    ``merged_root``. One merge at a time; the stream may run.
    """
    arrivals = spark.read.schema(f"{STREAM_RECORD_DDL}, arrived BIGINT").parquet(output_path)
    until, table = _merged(spark, view)
    current = spark.table(view) if table else arrivals
    before = _files(current).collect()  # one row for each reported month
    newest = arrivals.where(F.col("arrived") > until).agg(F.max("arrived")).first()[0]
    if newest is not None:
        new = arrivals.where(F.col("arrived").between(until + 1, newest)).select(*RECORD_COLUMNS)
        table = _write_merged(spark, new, table, f"{merged_root}/{newest}-{uuid.uuid4().hex[:8]}", view, file_bytes)
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote(view)} TBLPROPERTIES ('merged.until' = '{newest}', 'merged.table' = '{table}') AS "
            f"SELECT {COLUMNS} FROM {quote(table)} UNION ALL "
            f"SELECT {COLUMNS} FROM parquet.`{output_path}` WHERE arrived > {newest}"
        )
    counted = spark.createDataFrame([row[:4] for row in before], "year int, month int, rows long, files_before long")
    if not before:
        return counted.withColumn("files_after", F.col("files_before"))
    after = _files(spark.table(view)).select(*MONTH, F.col("files").alias("files_after"))
    return counted.join(after, MONTH)


def _write_merged(spark: SparkSession, new: DataFrame, table: str | None, folder: str, view: str, file_bytes: int) -> str:
    """Write the months of ``new``, with their rows in ``table``, to ``folder``;
    returns a new table of these and of the other months of ``table``."""
    rows, files, older = new, _files(new), []
    if table:
        rows, files = rows.unionByName(spark.table(table)), files.unionByName(_files(spark.table(table)))
        older = _files(spark.table(table)).collect()
    pieces = files.groupBy(*MONTH).agg(F.least(F.ceil(F.sum("bytes") / file_bytes), F.sum("files")).alias("pieces"))
    grown = pieces.join(new.select(*MONTH).distinct(), MONTH, "left_semi")
    piece = F.pmod(F.xxhash64("category", "sales", "date"), "pieces")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # By range, large months get a task each; by hash, several could share one.
    dealt = rows.join(F.broadcast(grown), MONTH).withColumn("piece", piece).repartitionByRange(tasks, *MONTH, "piece")
    dealt.select(*RECORD_COLUMNS).write.partitionBy(*MONTH).parquet(folder)

    written = _files(spark.read.schema(STREAM_RECORD_DDL).parquet(folder)).collect()
    folders = {(row.year, row.month): row.folder for row in older + written}
    merged = f"{view}_{folder[-8:]}"
    ensure_database(spark, view.split(".")[0])
    ensure_external_table(spark, merged, STREAM_RECORD_DDL, folder, MONTH)
    parts = " ".join(f"PARTITION (year = {y}, month = {m}) LOCATION '{at}'" for (y, m), at in folders.items())
    spark.sql(f"ALTER TABLE {quote(merged)} ADD {parts}")
    return merged
