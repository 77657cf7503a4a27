"""Whitening of vectors by shifted Cholesky QR.

The centred rows X are never decomposed in one place. Each pass adds up the
small Gram matrix of the rows over all tasks, takes its Cholesky factor and
solves the rows against it, which leaves them nearly orthonormal; a second and
third pass remove what rounding left. The product R of the factors has the
singular values and right singular vectors of X, so its decomposition gives the
principal components without the error that comes from squaring X. A small shift
of the diagonal, the same in every pass and taken off at the end, keeps the
factors sound where dimensions depend on each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
LARGEST = 1e9  # entries beyond are taken for this
PASSES = 3
FINEST = 1e-12  # smaller shares of the variance are rounding
EPS = np.finfo(float).eps

Rows = Callable[[np.ndarray], np.ndarray]


def _grid(vectors: pd.Series, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those as whole numbers."""
    usable = np.array([v is not None and len(v) == dims for v in vectors], bool)
    entries = np.array(vectors[usable].tolist(), float).reshape(-1, dims)
    finite = np.isfinite(entries).all(axis=1)
    usable[usable] = finite
    return usable, np.floor(np.clip(entries[finite], -LARGEST, LARGEST) * SCALE).astype(np.int64) + OFFSET


def _total(rows: DataFrame, dims: int, partial: Rows, kind: str) -> np.ndarray:
    """Sum over all rows of the matrix that ``partial`` makes of a block of
    them. Each task sends one matrix, whose lines are then added in parallel."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(partial(points) for _, points in (_grid(batch["vector"], dims) for batch in batches) if len(points))
        if np.ndim(total):
            yield pd.DataFrame({"line": range(len(total)), "cells": list(total)})

    def added(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "cells": [np.sum(np.stack(lines["cells"].to_numpy()), axis=0)]})

    schema = f"line int, cells array<{kind}>"
    lines = rows.select("vector").mapInPandas(of_task, schema).groupBy("line").applyInPandas(added, schema)
    return np.array([row.cells for row in sorted(lines.collect())])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """Every vector along the ``components`` directions of largest variance,
    scaled to variance 1.

    An entry c counts as the whole number x = floor(1024 c) + 100000, so that
    sums are exact. Returns one row for each vector and component, from 1 on:
    ``id, component, n`` (vectors), ``deviation`` (sum of (n x - sum of x)^2
    over the dimensions, exact; null beyond 64 bits), ``whitened, explained``
    (the component's share of the variance) and ``identity_error`` (the largest
    entry by which the covariance of ``whitened`` differs from the identity).

    Vectors that are null, or hold null or non-finite entries, are left out, as
    are those that differ in length from the most common one. Repeated rows
    count as often as they stand there. Directions without variance give no
    component, so that equal vectors alone return nothing. Reads ``vectors``
    several times. The driver holds matrices of dimensions x dimensions, never
    rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().where("dims > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common.dims if common else 1
    counts = _total(rows, dims, lambda x: np.array([x.sum(axis=0), np.full(dims, len(x))]), "bigint")
    sums, n = (counts[0], int(counts[1][0])) if len(counts) else (np.zeros(dims, np.int64), 0)

    factor, shift = np.eye(dims), 0.0
    for _ in range(PASSES):
        solve = np.linalg.inv(factor)
        gram = _total(rows, dims, _gram(n, sums, solve), "double")
        if not gram.any():  # no rows, or equal ones
            factor = np.zeros((dims, dims))
            break
        shift = shift or dims * EPS * np.trace(gram)
        factor = np.linalg.cholesky(gram + shift * solve.T @ solve).T @ factor
    _, singular, directions = np.linalg.svd(factor)
    variances = np.maximum(singular**2 - shift, 0) / max(n, 1)
    found = min(components, int((variances > max(FINEST * variances.sum(), FINEST)).sum()))
    projection = directions[:found].T / np.sqrt(variances[:found])
    covariance = _total(rows, dims, _gram(n, sums, projection), "double") / n if found else np.eye(0)
    error = float(np.abs(covariance - np.eye(found)).max(initial=0))

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(vectors: pd.Series) -> pd.DataFrame:
        usable, x = _grid(vectors, dims)
        result = pd.DataFrame({"deviation": None, "whitened": None}, range(len(vectors)), dtype=object)
        result.loc[usable, "deviation"] = _deviations(x, n, sums)
        result.loc[usable, "whitened"] = pd.Series(list(_centred(x, n, sums) @ projection), np.flatnonzero(usable), dtype=object)
        return result

    shares = F.array(*[F.lit(float(v)) for v in variances[:found] / variances.sum()], F.lit(0.0))
    return (
        rows.select("id", projected("vector").alias("vector"))
        .select("id", "vector.deviation", F.posexplode("vector.whitened").alias("place", "whitened"))
        .select(
            "id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            shares[F.col("place")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    if n * float(np.abs(x).max(initial=0)) < 2**62:
        return (n * x - sums) / n
    return x - sums / n


def _gram(n: int, sums: np.ndarray, solve: np.ndarray) -> Rows:
    def gram(x: np.ndarray) -> np.ndarray:
        solved = _centred(x, n, sums) @ solve
        return solved.T @ solved

    return gram


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact sums of squares, None where they don't fit 64 bits."""
    rough = ((n * x.astype(float) - sums) ** 2).sum(axis=1)
    exact = np.full(len(x), None, object)
    small = rough < 2**62
    exact[small] = ((n * x[small] - sums) ** 2).sum(axis=1)
    for i in np.flatnonzero(~small & (rough < 2**64)):
        total = sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], sums, strict=True))
        exact[i] = total if total < 2**63 else None
    return exact
