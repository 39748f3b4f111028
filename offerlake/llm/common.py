"""What the corpus operators share: table reading, Arrow passes over whole
texts, and running sums that no single task has to hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import StructType

from offerlake.session import materialize, new_run_dir


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back."""
    return materialize(df, new_run_dir(df.sparkSession, name))


def map_texts(df: DataFrame, columns: list[Column | str], schema: str,
              work: Callable[..., dict]) -> DataFrame:
    """Pass ``columns`` in Arrow batches to ``work``, which takes one Python
    list per column and returns one array or list per field of ``schema``."""
    inner = df.select(*columns)
    kinds = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(kinds)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = work(*(c.to_pylist() for c in batch.slice(at, 1000).columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[f.name], type=f.type) for f in fields], schema=fields)

    return inner.mapInArrow(run, kinds)


def smallest_hashes(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """The ``rows`` rows of least hash of ``key`` among about ``total``.

    A threshold first leaves about twice as many, so what is sorted does not
    grow with the table; a smaller ``total`` than there are rows is safe.
    """
    low, share = -(1 << 63), min(1.0, (2 * rows + 100) / max(total, 1))
    near = df if share == 1 else df.where(F.xxhash64(key) < F.lit(low + int(share * (1 << 64))))
    return near.orderBy(F.xxhash64(key), key).limit(rows)


def runs_of_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal first column, a table for each, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column(0)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def bounded_cells(df: DataFrame, keys: list[str], spread: str, limit: int,
                  weight: Column | None = None) -> DataFrame:
    """Deal the rows of each group of equal ``keys`` into cells that one task can hold.

    Adds ``cell``, a number that stands for the group and two of its blocks of
    about ``limit`` rows (or sum of ``weight``), and ``block``. Any two rows of a
    group share a cell: rows of one block the cell that has only this block,
    others the cell of both. A group up to ``limit`` is one block. Groups of one
    row are left out.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum(
        F.lit(1) if weight is None else weight).alias("_n")).where("_rows > 1")
    blocks = F.ceil(F.col("_n") / limit).cast("long")
    return (df.join(sizes, keys)
            .withColumn("block", F.pmod(F.xxhash64(spread), blocks))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("cell", F.xxhash64(*keys, F.least("block", "_other"), F.greatest("block", "_other")))
            .drop("_rows", "_n", "_other"))


def join_per_key(df: DataFrame, per_key: DataFrame, key: str, spread: str, parts: int = 64) -> DataFrame:
    """Left join of ``df`` with a table of one row per ``key``, also by ``part``.

    Each key's rows are dealt by ``spread`` into ``parts`` parts, for each of
    which the small table has a copy, so a key with most rows fills many tasks.
    """
    copies = per_key.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return df.withColumn("part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int")).join(
        copies, [key, "part"], "left")


def running_sums(df: DataFrame, keys: list[str], spread: str, order: list[str],
                 value: str, rows: int = 20_000) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same ``keys``
    (never null) that come earlier by ``(spread, *order)``.

    ``spread`` is an evenly spread 64-bit number, such as a hash. Its leading
    bits cut every key into buckets of about ``rows`` rows; only bucket totals
    are summed in one place, so a key may hold any share of the table. ``df``
    is read three times, so pass a written table.
    """
    bits = max(1, (df.count() // rows).bit_length())
    cut = df.withColumn("_bucket", F.shiftright(spread, 64 - bits))
    totals = cut.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = W.partitionBy(*(keys or [F.lit(0)])).orderBy("_bucket")
    totals = totals.select(*keys, "_bucket", (
        F.sum("_sum").over(earlier.rowsBetween(W.unboundedPreceding, 0)) - F.col("_sum")
    ).alias("_base"))
    inside = (W.partitionBy(*keys, "_bucket").orderBy(spread, *order)
              .rowsBetween(W.unboundedPreceding, 0))
    return (cut.join(totals, [*keys, "_bucket"])
            .withColumn("before", F.col("_base") + F.sum(value).over(inside) - F.col(value))
            .drop("_bucket", "_base"))
