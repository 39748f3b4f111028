"""Joins to what was known at a time.

A running maximum or sum over a whole table, or over a busy key, would put all its rows
into one task. So for those, time falls into buckets: inside a bucket a window looks
back over that bucket's rows, and one row per bucket carries the value on to later
ones. A task then holds one key's rows of one bucket, whatever the key's share.
The rows of every other key are put in order at once, which moves them only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from offerlake.operators.busy import BUSY_ROWS, busy_keys


def latest_before(queries: DataFrame, facts: DataFrame, keys: list[str], at: str, value: str,
                  bucket_seconds: int = 3600, least: bool = False, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """``queries`` with ``value``: the greatest one (or the ``least``) among ``facts`` of
    equal ``keys`` whose time ``at`` is not after the query's, NULL if there is none.

    To get the latest fact, let ``value`` be a struct that begins with its time.
    ``keys`` may be empty and must not be NULL. Repeated rows stay. Only keys with
    more than ``busy_rows`` rows are spread over buckets of time.
    """
    fold, both = (F.min, F.least) if least else (F.max, F.greatest)
    if not keys:
        return _folded_before(queries, facts, keys, at, value, bucket_seconds, fold, both)
    busy = F.broadcast(busy_keys(queries.select(*keys).unionByName(facts.select(*keys)), keys, busy_rows))
    asked = _with_all(queries, [*keys, at]).join(busy, keys, "left_anti")
    known = _with_all(facts, keys).join(busy, keys, "left_anti")
    back = W.partitionBy(*keys).orderBy(at).rangeBetween(W.unboundedPreceding, W.currentRow)
    at_once = (asked.select(*keys, at, F.struct(*queries.columns).alias("_row"))
               .unionByName(known.select(*keys, at, value), allowMissingColumns=True)
               .withColumn(value, fold(value).over(back)).where("_row is not null").select("_row.*", value))
    asked, known = (rows.join(busy, keys, "left_semi") for rows in (queries, facts))
    return at_once.unionByName(_folded_before(asked, known, keys, at, value, bucket_seconds, fold, both))


def sum_before(queries: DataFrame, facts: DataFrame, keys: list[str], at: str, value: str,
               bucket_seconds: int = 3600) -> DataFrame:
    """Like ``latest_before``, but with the sum of the numbers ``value``, 0 if there is none."""
    return _folded_before(queries, facts, keys, at, value, bucket_seconds, F.sum,
                          lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _with_all(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows without NULL in ``columns``; said early, so that steps over the same rows share their shuffle."""
    for column in columns:
        rows = rows.where(F.col(column).isNotNull())
    return rows


def _folded_before(queries: DataFrame, facts: DataFrame, keys: list[str], at: str, value: str, bucket_seconds: int,
                   fold: Callable[..., Column], both: Callable[..., Column]) -> DataFrame:
    bucket = F.floor(F.unix_seconds(at) / bucket_seconds).alias("_bucket")
    queries, facts = _with_all(queries, [*keys, at]), _with_all(facts, keys)
    steps = facts.groupBy(*keys, at).agg(fold(value).alias(value)).select("*", bucket)
    asked = queries.select(*keys, at, bucket, F.struct(*queries.columns).alias("_row"))
    back = W.partitionBy(*keys, "_bucket").orderBy(at).rangeBetween(W.unboundedPreceding, W.currentRow)
    inside = (asked.unionByName(steps, allowMissingColumns=True)
              .withColumn("_inside", fold(value).over(back)).where("_row is not null"))
    per_bucket = (steps.select(*keys, "_bucket", value)
                  .unionByName(asked.select(*keys, "_bucket").distinct(), allowMissingColumns=True)
                  .groupBy(*keys, "_bucket").agg(fold(value).alias("_most")))
    sooner = W.partitionBy(*keys).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    earlier = per_bucket.select(*keys, "_bucket", fold("_most").over(sooner).alias("_earlier"))
    return inside.join(earlier, [*keys, "_bucket"], "left").select(
        "_row.*", both(F.col("_inside"), F.col("_earlier")).alias(value))
