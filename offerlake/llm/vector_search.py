"""Exact top-k inner products by a Voronoi join.

Pivots cut the vectors into cells. A cell's summary (rows, radius) bounds every
inner product with it: ``q.p - |q| r <= q.x <= q.p + |q| r`` for pivot ``p``.
The lower bounds of all cells give each query a score that ``k`` vectors reach
for sure; the query then visits only cells whose upper bound reaches that
score. Cells and queries meet in blocks of bounded size, so neither a crowded
cell nor a common vector gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from offerlake.llm.common import map_texts, read, save, smallest_hashes


def _whole(vector: str, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _usable(vector: str) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores, ties to earlier columns."""
    k = min(k, scores.shape[1])
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    rows, columns = [], []
    for i, bound in enumerate(least):
        near = np.flatnonzero(scores[i] >= bound)
        near = near[np.argsort(-scores[i, near], kind="stable")[:k]]
        near = near[np.isfinite(scores[i, near])]
        rows.append(np.full(len(near), i))
        columns.append(near)
    return np.concatenate(rows), np.concatenate(columns)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                pivots: int = 64, block_rows: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    ``vectors`` holds ``vec_id`` and ``embedding``; components count as
    ``floor(scale * x)``, so scores are whole numbers. A query never matches its
    own id; ties go to the smaller id. Only vectors of equal length can match, so
    each length is searched by itself. Null vectors, empty ones and those with
    null or non-finite components take no part. Empty tables give empty results.
    """
    whole = save(vectors.where(_usable("embedding")).select(
        "vec_id", _whole("embedding", scale).alias("v"), is_query.alias("is_query")), "vectors")
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for r in whole.groupBy(F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy("width").collect():
        found = found.unionByName(_matches(whole.where(F.size("v") == r.width), r.width, r.n, k, pivots, block_rows))
    return found


def _matches(whole: DataFrame, width: int, total: int, k: int, pivots: int, block_rows: int) -> DataFrame:
    """Matches among the ``total`` vectors of ``whole``, all of length ``width``."""
    centres = smallest_hashes(whole, "vec_id", pivots, total).select("v").collect()
    points = np.array([c.v for c in centres]).reshape(-1, width)

    def assign(ids, rows, queries):
        x = np.array(rows).reshape(-1, width)
        far = np.sqrt(np.maximum((x * x).sum(1)[:, None] - 2 * x @ points.T + (points ** 2).sum(1), 0))
        cell = far.argmin(1)
        return {"vec_id": ids, "v": rows, "is_query": queries, "cell": cell,
                "far": far[np.arange(len(x)), cell]}

    placed = save(map_texts(whole, ["vec_id", "v", "is_query"],
                            "vec_id long, v array<double>, is_query boolean, cell int, far double",
                            assign), "cells")
    summary = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("r")).orderBy("cell").collect()
    cells, count, radius = (np.array([r[i] for r in summary]) for i in range(3))
    blocks = {int(c): -(-int(n) // block_rows) for c, n in zip(cells, count)}
    query_blocks = -(-placed.where("is_query").count() // block_rows)

    def route(ids, rows):
        q = np.array(rows).reshape(-1, width)
        middle, reach = q @ points[cells].T, np.linalg.norm(q, axis=1)[:, None] * (radius + 1e-6)
        order = np.argsort(reach - middle, axis=1)
        enough = (np.cumsum(count[order], axis=1) > k).argmax(axis=1)
        floor = np.take_along_axis(middle - reach, order[np.arange(len(q)), enough][:, None], axis=1)
        floor[count.sum() <= k] = -np.inf
        return {"vec_id": ids, "v": rows, "visits": [
            [c * 1_000_000 + b for c in cells[row].tolist() for b in range(blocks[c])]
            for row in middle + reach >= floor]}

    in_cell = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))
    data = placed.select("vec_id", "v", (F.col("cell").cast("long") * 1_000_000 + F.pmod(F.xxhash64("vec_id"), in_cell[F.col("cell")])).alias("place"))
    asked = save(map_texts(placed.where("is_query"), ["vec_id", "v"],
                      "vec_id long, v array<double>, visits array<long>", route).select(
        "vec_id", "v", F.explode("visits").alias("place"),
        F.pmod(F.xxhash64("vec_id"), F.lit(max(query_blocks, 1))).cast("int").alias("part")), "visits")
    # A block of a cell goes only where queries visit it.
    data = data.join(asked.select("place", F.col("part").alias("asking")).distinct(), "place")

    def solve(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, matrix = rows.vec_id.to_numpy(), np.stack(rows.v).T
            for at in range(0, len(queries), 256):
                some = queries.iloc[at:at + 256]
                own = some.vec_id.to_numpy()
                scores = np.stack(some.v) @ matrix
                scores[own[:, None] == ids] = -np.inf
                i, j = _best(scores, k)
                found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[j],
                                           "score": scores[i, j].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    partial = asked.groupBy("place", "part").cogroup(data.groupBy("place", "asking")).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of each hundredth vector among all others."""
    return top_matches(read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
