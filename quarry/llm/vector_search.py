"""Exact top-k search by inner product over an index of pivots and distances.

Every vector is keyed by its nearest pivot and its distance to it, and the sorted keys
are cut into annuli of bounded size. For a query ``q`` and a vector ``x`` at distance
``r`` from pivot ``p``, the triangle inequality gives ``|q - x| >= | |q - p| - r |``, and

    q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2

turns that into an upper bound of the score. A query visits annuli from the highest bound
down and stops at the first one that cannot beat its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import staged
from quarry.sources.readers import read_table

HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
RING_SCHEMA = (
    "ring bigint, size int, pivot int, near double, far double, norm double, width int, ids binary, vectors binary"
)


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the components as ``floor(scale * x)``.

    Null vectors, vectors with a null or non-finite component and null ids are left out.
    """
    x = F.col(vector_col)
    finite = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite)
    return usable.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * F.lit(scale)).cast("double")).alias("v"),
    )


def matrix(vectors, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector has zeros behind it, which add nothing to a product."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in doubles while every sum stays below 2^53."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def build_rings(vectors: DataFrame, pivots: np.ndarray, ring_size: int) -> DataFrame:
    """The index: one row per annulus of at most ``ring_size`` vectors around one pivot."""
    width = pivots.shape[1]

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["v"], max([width, *map(len, batch["v"])]))
            p = np.pad(pivots, ((0, 0), (0, x.shape[1] - width)))
            square = np.maximum((x**2).sum(1)[:, None] + (p**2).sum(1) - 2 * x @ p.T, 0)
            nearest = square.argmin(1)
            yield batch.assign(pivot=nearest, distance=np.sqrt(square[np.arange(len(x)), nearest]))

    def rings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held = TaskContext.get().partitionId() << 32, pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch])
            while len(held) >= ring_size or held["pivot"].iat[0] != held["pivot"].iat[-1]:
                first = held[held["pivot"] == held["pivot"].iat[0]][:ring_size]
                yield ring(number, first)
                held, number = held[len(first) :], number + 1
                if held.empty:
                    break
        if len(held):
            yield ring(number, held)

    def ring(number: int, rows: pd.DataFrame) -> pd.DataFrame:
        x = matrix(rows["v"], max([width, *map(len, rows["v"])]))
        return pd.DataFrame(
            {
                "ring": [number], "size": len(x), "pivot": rows["pivot"].iat[0],
                "near": rows["distance"].min(), "far": rows["distance"].max(),
                "norm": np.sqrt((x**2).sum(1).max()), "width": x.shape[1],
                "ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "vectors": [x.astype("<f8").tobytes()],
            }
        )

    keys = vectors.mapInPandas(keyed, "vec_id bigint, v array<double>, pivot int, distance double")
    return (
        keys.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
        .mapInPandas(rings, RING_SCHEMA)
    )


def search_block(queries: pd.DataFrame, rings: pd.DataFrame, pivots: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best hits of every query of a block among some annuli."""
    width = int(max([pivots.shape[1], *rings["width"], *map(len, queries["v"])]))
    q = matrix(queries["v"], width)
    own, n = queries["vec_id"].to_numpy(), len(queries)
    to_pivot = np.sqrt(((q[:, None, : pivots.shape[1]] - pivots) ** 2).sum(2) + (q[:, pivots.shape[1] :] ** 2).sum(1)[:, None])
    to_pivot = to_pivot[:, rings["pivot"].to_numpy()]
    near, far, norm = (rings[c].to_numpy() for c in ("near", "far", "norm"))
    gap = np.maximum(np.maximum(to_pivot - far, near - to_pivot), 0)
    # One is added for rounding: scores are integers.
    bound = ((q**2).sum(1)[:, None] + norm**2 - gap**2) / 2 * (1 + 1e-9) + 1
    order = np.argsort(-bound.max(0, initial=-np.inf))
    top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n
    kth = np.full(n, -np.inf)
    for r in order:
        asking = np.flatnonzero(bound[:, r] >= kth)
        if not len(asking):
            continue
        ring = rings.iloc[r]
        ids = np.frombuffer(ring["ids"], "<i8")
        x = np.frombuffer(ring["vectors"], "<f8").reshape(len(ids), -1)
        found = scores(q[asking], np.pad(x, ((0, 0), (0, width - x.shape[1]))))
        for i, score in zip(asking, found):
            better = np.flatnonzero((score >= kth[i]) & (ids != own[i]))
            score, hit = np.concatenate([top[i][0], score[better]]), np.concatenate([top[i][1], ids[better]])
            first = np.lexsort((hit, -score))[:k]
            top[i] = score[first], hit[first]
            if len(first) == k:
                kth[i] = score[first[-1]]
    return pd.DataFrame(
        {
            "query_id": np.repeat(own, [len(s) for s, _ in top]),
            "vec_id": np.concatenate([h for _, h in top] or [own]),
            "score": np.concatenate([s for s, _ in top] or [own]),
        }
    )


def top_k(
    vectors: DataFrame,
    is_query,
    k: int,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_pivots: int = 64,
    ring_size: int = 1024,
    rings_per_block: int = 32,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vec_id``. Scores are inner products of the components
    as ``floor(scale * x)``; ties go to the smaller id. The pivots are ``n_pivots`` vectors
    of the table, those with the smallest hashed ids; every vector is indexed. Vectors that
    ``quantized`` leaves out take no part. Rows with the query's own id are no candidates;
    where an id repeats with several vectors, the largest one asks. Blocks of queries meet
    blocks of annuli, so a task holds one of each, however large the table is.
    """
    usable = quantized(vectors, id_col, vector_col, scale)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(n_pivots).collect()
    pivots = matrix([r["v"] for r in sample] or [[]], max([1, *(len(r["v"]) for r in sample)]))
    rings = staged(build_rings(usable, pivots, ring_size), "rings")
    queries = usable.where(is_query).groupBy("vec_id").agg(F.max("v").alias("v"))
    ring_blocks = max(1, -(-rings.count() // rings_per_block))
    query_blocks = max(1, -(-queries.count() // queries_per_block))
    dealt_rings = rings.withColumn("ring_block", F.pmod(F.xxhash64("ring"), F.lit(ring_blocks))).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<bigint>"))
    )
    dealt_queries = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))).withColumn(
        "ring_block", F.explode(F.sequence(F.lit(0), F.lit(ring_blocks - 1)).cast("array<bigint>"))
    )
    blocks = ["ring_block", "query_block"]
    hits = (
        dealt_queries.groupBy(*blocks).cogroup(dealt_rings.groupBy(*blocks))
        .applyInPandas(lambda q, r: search_block(q, r, pivots, k), HIT_SCHEMA)
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth stored embedding among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
