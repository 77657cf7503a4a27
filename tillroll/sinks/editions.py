"""Small tables that a stream replaces with each batch.

Every edition of such a table is a folder of plain Parquet. A stream writes its
own two folders in turn, so the edition before stays readable, and a batch that
is run again writes the same folder with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stored(spark: SparkSession, root: str, columns_ddl: str) -> DataFrame:
    schema = f"{columns_ddl}, edition BIGINT, stream STRING, turn INT"
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _latest(stored: DataFrame) -> tuple[int, DataFrame]:
    latest = stored.agg(F.max("edition")).first()[0] or 0
    return latest, stored.where(F.col("edition") == latest).drop("edition", "stream", "turn")


def read_edition(spark: SparkSession, root: str, columns_ddl: str) -> DataFrame:
    """The latest edition of the table at ``root``; no rows before the first."""
    return _latest(_stored(spark, root, columns_ddl))[1]


def replace_edition(
    spark: SparkSession, root: str, columns_ddl: str, batch_id: int, make: Callable[[DataFrame], DataFrame], own_state: bool = False
) -> None:
    """Inside a ``foreachBatch`` function: write the edition that ``make`` derives
    from the one before.

    ``own_state`` says that the rows come from totals in the stream's checkpoint.
    A stream on another checkpoint, whose totals would start from nothing, then
    fails and leaves the table as it is.
    """
    # The id is stored in the checkpoint: a restart keeps it.
    stream, turn = spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id % 2
    stored = _stored(spark, root, columns_ddl)
    if own_state:
        writers = {row.stream for row in stored.select("stream").distinct().collect()}
        if writers - {stream}:
            raise RuntimeError(f"{root} was written from another checkpoint, which holds its totals; continue that one or name a new table")
    latest, before = _latest(stored.where((F.col("stream") != stream) | (F.col("turn") != turn)))
    made = make(before).withColumn("edition", F.lit(latest + 1).cast("bigint"))
    made.write.mode("overwrite").parquet(f"{root}/stream={stream}/turn={turn}")
