"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by pseudo-random rotations (sign flips and fast Hadamard
transforms) and hashed to the axis it then lies closest to. Several rotations
form a table's bucket; each vector also visits the buckets of its runner-up
axes. Pairs that share a bucket are compared by their true cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import connected_components, staged


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of 2."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), width)
        half *= 2
    return rows


def bucket_codes(vectors: np.ndarray, tables: int, rotations: int, seed: int = 0) -> np.ndarray:
    """Buckets of each vector by table: its own first, then those it visits,
    one for each rotation with the runner-up axis in place of the closest."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    codes = np.zeros((len(vectors), tables, 1 + rotations), np.int64)
    for table in range(tables):
        for rotation in range(rotations):
            turned = padded
            for signs in np.random.default_rng([seed, table, rotation, width]).choice([-1.0, 1.0], (3, width)):
                turned = hadamard(turned * signs)
            two = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            axes = 2 * two + (np.take_along_axis(turned, two, 1) < 0)
            codes[:, table] *= 2 * width
            codes[:, table] += axes[:, :1]
            codes[:, table, 1 + rotation] += axes[:, 1] - axes[:, 0]
    return codes


def _hashed(tables: int, rotations: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(same["vector"].to_numpy()).astype(float)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                codes = bucket_codes(vectors, tables, rotations)
                yield same.assign(codes=list(codes.reshape(len(same), -1)))

    return rows


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First table in which each pair shares a bucket, and the smaller such
    bucket there. Two visitors of a bucket don't meet in it."""
    home_a, home_b = a[:, :, 0], b[:, :, 0]
    at_a, at_b = (b == home_a[:, :, None]).any(2), (a == home_b[:, :, None]).any(2)
    far = np.iinfo(np.int64).max
    bucket = np.minimum(np.where(at_a, home_a, far), np.where(at_b, home_b, far))
    table = (at_a | at_b).argmax(1)
    return table, bucket[np.arange(len(a)), table]


def _compared(tables: int, rotations: int, least_cosine: float):
    """Compares the vectors of each block in a pack of blocks."""

    def links(pack: pd.DataFrame) -> pd.DataFrame:
        pack = pack.sort_values(["dims", "at", "bucket", "low", "high"], kind="stable").reset_index(drop=True)
        keys = pack[["dims", "at", "bucket", "low", "high"]].to_numpy()
        edges = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1), True])
        ids, copies, part, home = (pack[c].to_numpy() for c in ("id", "copies", "part", "home"))
        found = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if end - start < 2 or not home[start:end].any():
                continue
            block = slice(start, end)
            _, at, bucket, low, high = keys[start]
            vectors = np.stack(pack["vector"].to_numpy()[block]).astype(float)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            near = vectors @ vectors.T >= least_cosine
            near &= home[block][:, None] | home[block][None]
            if low != high:
                near &= part[block][:, None] != part[block][None]
            np.fill_diagonal(near, False)
            a, b = np.nonzero(near)
            if not len(a):
                continue
            codes = np.stack(pack["codes"].to_numpy()[block]).reshape(end - start, tables, 1 + rotations)
            counted = np.zeros(end - start, np.int64)
            for some in range(0, len(a), 1 << 16):
                i, j = a[some : some + (1 << 16)], b[some : some + (1 << 16)]
                table, where = _first_meeting(codes[i], codes[j])
                new = (table == at) & (where == bucket)
                np.add.at(counted, i[new], copies[block][j[new]])
            # Each vector hangs below the smallest id it can reach in the block.
            own = ids[block]
            root = own.copy()
            while True:
                lower = root.copy()
                np.minimum.at(lower, a, root[b])
                if (lower == root).all():
                    break
                root = lower
            linked = near.any(1)
            found.append(pd.DataFrame({"id": own[linked], "links": counted[linked], "root": root[linked]}))
        if not found:
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        return pd.concat(found).groupby(["id", "root"], as_index=False)["links"].sum()[["id", "links", "root"]]

    return links


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_cosine: float = 0.9,
    tables: int = 8,
    rotations: int = 2,
    block_rows: int = 2000,
    pack_rows: int = 5000,
) -> DataFrame:
    """Links and group of each vector, one row per input row.

    Returns ``(id_col, n_links, component_id, kept)``: the number of other rows
    with a cosine of ``least_cosine`` or more found by the hashing, the smallest
    id reachable over links, and whether that is the row itself. Vectors that
    are null, empty, all zero or hold null or non-finite values link with
    nothing, as do vectors of different lengths. Ids are integers; ids may
    repeat, a row without an id is kept.

    Equal vectors are compared once and counted as often as they occur. A
    bucket of more than ``block_rows`` vectors is compared block against block
    in separate tasks. With 64 dimensions, 8 tables of 2 rotations find 99 % of
    the pairs at a cosine of 0.9 and nearly all above it. Take more rotations,
    and tables, as vectors grow by the hundred million.
    """
    size = F.size("vector")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vector").isNotNull() & (size > 0) & finite & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("row_id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = (
        rows.where("usable and row_id is not null").groupBy("vector").agg(F.min("row_id").alias("id"), F.count("*").alias("copies"))
    )
    # Ids may repeat, so the vectors get numbers of their own to be told apart.
    distinct = staged(distinct.withColumn("own", F.monotonically_increasing_id()), "vectors")

    width = 1 + rotations
    hashed = staged(
        distinct.select(F.col("own").alias("id"), "copies", "vector").mapInPandas(
            _hashed(tables, rotations), f"id bigint, copies bigint, vector {dict(distinct.dtypes)['vector']}, codes array<bigint>"
        ),
        "codes",
    )
    visits = F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(tables - 1)),
        lambda t: F.transform(
            F.slice("codes", t * width + 1, width),
            lambda code, i: F.struct(t.alias("at"), code.alias("bucket"), (i == 0).alias("home")),
        ),
    ))
    keys = ["dims", "at", "bucket"]
    placed = hashed.select("id", F.size("vector").alias("dims"), F.inline(visits))
    counts = placed.groupBy(*keys).agg(F.count("*").alias("rows"), F.max("home").alias("lived_in")).where("rows > 1 and lived_in")
    parts = F.ceil(F.col("rows") / block_rows).cast("int")
    blocks = (
        hashed.select("*", F.size("vector").alias("dims"), F.inline(visits))
        .join(counts.select(*keys, parts.alias("parts")), keys)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("parts", "other")
    )
    packs = max(1, counts.agg(F.sum("rows")).first()[0] or 0) // pack_rows + 1
    found = staged(
        blocks.groupBy(F.pmod(F.xxhash64(*keys, "low", "high"), F.lit(packs)))
        .applyInPandas(_compared(tables, rotations, least_cosine), "id bigint, links bigint, root bigint"),
        "similar",
    )
    groups = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(links.withColumnRenamed("id", "own"), "own", "left")
        .join(groups.withColumnRenamed("node", "own"), "own", "left")
        .withColumn("group", F.coalesce("component", "own"))
    )
    smallest = named.groupBy("group").agg(F.min("id").alias("component_id"))
    labels = named.join(smallest, "group").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = rows.where("usable and row_id is not null").join(labels, "vector").select("row_id", "n_links", "component_id")
    alone = rows.where("not usable or row_id is null").select("row_id", F.lit(0).cast("bigint").alias("n_links"), F.col("row_id").alias("component_id"))
    return linked.union(alone).select(
        F.col("row_id").alias(id_col), "n_links", "component_id", F.col("row_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
