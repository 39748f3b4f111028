"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star steps: a *large-star* step hangs every larger neighbour of a
vertex on the smallest vertex of its neighbourhood, a *small-star* step does
the same for the smaller ones. Both keep components apart and whole, and the
edges end as one star per component around its smallest id. The number of
rounds grows with the logarithm of the longest chain, whatever order its ids
have, so rounds simply go on until the edges stop changing. Every round is
written to a run folder under the shared root and read back: lineage stays one
round long and a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.session import materialize, new_run_dir


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered edges ``(a, b)`` with ``a < b``; self-loops dropped."""
    return (edges.where(F.col(src) != F.col(dst))
            .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex around it."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (around.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("m").alias("a"), "b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    joined = edges.join(least, "b")
    return (joined.select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` where ``component`` is the smallest vertex id of
    the vertex's connected component; only vertices with an edge appear."""
    return _label(undirected(edges, src, dst))[0]


def _label(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Components of distinct ordered pairs, and the rounds they took."""
    run = new_run_dir(pairs.sparkSession, "components")
    stars = materialize(pairs, f"{run}/round=0")
    before, rounds = _fingerprint(stars), 0
    while before[0]:
        rounds += 1
        stars = materialize(_small_star(_large_star(stars)), f"{run}/round={rounds}")
        now = _fingerprint(stars)
        if now == before:
            break
        before = now
    centres = stars.select(F.col("a").alias("vertex"), F.col("a").alias("component")).distinct()
    return (stars.select(F.col("b").alias("vertex"), F.col("a").alias("component"))
            .unionByName(centres), rounds)


def component_summary(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component, size, edges`` with per-component vertex and edge counts."""
    pairs = materialize(undirected(edges, src, dst),
                        new_run_dir(edges.sparkSession, "pairs"))
    comp = _label(pairs)[0]
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    edge_counts = (pairs.join(comp.select(F.col("vertex").alias("a"), "component"), "a")
                   .groupBy("component").agg(F.count(F.lit(1)).alias("edges")))
    return (comp.join(sizes, "component").join(edge_counts, "component")
            .select("vertex", "component", "size", "edges"))
