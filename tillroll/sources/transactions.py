"""Sale CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schemas import SALE_CSV_SCHEMA

# Reader options shared by batch and streaming reads of sale CSV files.
# Values are kept exactly as written (no trimming), a quoted empty field stays
# an empty string, and the header must name the declared columns. Records are
# one line each, so large files split into parallel byte ranges; pass
# ``multi_line=True`` for exports whose quoted fields hold line breaks (each
# file is then read by one task).
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    # With pruning, only the header names of columns in use would be compared.
    "columnPruning": "false",
    "mode": "PERMISSIVE",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
}


def with_source_file(df: DataFrame, root: str | None = None) -> DataFrame:
    """Add ``source_file``: the path of the file each row came from, relative to
    the folder ``root`` when given."""
    path = F.col("_metadata.file_path")
    if root:
        marker = root.rstrip("/").split("://")[-1] + "/"
        path = F.substring_index(path, marker, -1)
    return df.withColumn("source_file", path)


def read_sale_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = SALE_CSV_SCHEMA,
    infer_schema: bool = False,
    root: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read every ``*.csv`` file below ``path`` with a declared schema.

    A header whose column names differ from the schema fails the read instead
    of silently reading columns by position. ``infer_schema=True`` samples the
    files instead (an extra pass; avoid it on large inputs).
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if infer_schema:
        reader = reader.option("inferSchema", "true").option("enforceSchema", "true")
    else:
        reader = reader.schema(schema)
    return with_source_file(reader.csv(path), root)


def stream_sale_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = SALE_CSV_SCHEMA,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read sale CSV files as they arrive below ``path``; each file is read once."""
    reader = spark.readStream.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_source_file(reader.csv(path), root)
