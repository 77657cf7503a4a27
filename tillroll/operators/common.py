"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Equivalent to ``df.filter(condition).select(*columns)``, but written as a
    generator (each row yields a one-element array or nothing). The optimizer
    pushes an ordinary filter beneath the projection that computes its inputs
    and substitutes their definitions, so costly expressions (JSON decoding,
    date parsing) would run once for the filter and again for the output; a
    generator is not pushed through, so they run once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


ROWS_PER_TASK = 500_000


def bring_together(df: DataFrame, keys: Sequence[str], in_order: bool = False) -> DataFrame:
    """Rows of ``df`` with equal ``keys`` in one task, and with ``in_order`` tasks
    that follow each other in the order of the keys.

    A task gets about ``ROWS_PER_TASK`` rows, however many there are, so what
    follows can sort them in memory. The rows are counted first: left to itself,
    Spark merges tasks by their compressed size, and columns that compress well
    then fill a task with many millions of rows.
    """
    deal = df.repartitionByRange if in_order else df.repartition
    tasks = df.count() // ROWS_PER_TASK
    return deal(tasks, *keys) if tasks > 1 else deal(*keys)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column missing from a
    frame is filled with NULL."""
    stacked = frames[0]
    for other in frames[1:]:
        stacked = stacked.unionByName(other, allowMissingColumns=True)
    return stacked
