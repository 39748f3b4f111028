"""Running all-time totals of the fact streams.

Both fact tables are read as file streams with declared schemas, stacked
into one stream of ``keys, click_rows, clicks, convs, revenue`` and summed by
a single streaming aggregation (Spark rejects a join of two streaming
aggregates, but one aggregate over a union is fine). There is no watermark:
totals cover all time, so late rows count however old they are, and state
grows with the number of keys (use the RocksDB state store at scale).

In update mode each micro-batch emits the new totals of the keys it touched.
They are appended to a *change log* partitioned by batch id with dynamic
partition overwrite, so a replayed batch rewrites its own partition and
nothing is counted twice; the current totals are the latest row per key.
Every ``compact_every`` batches the latest rows are written as a compacted
base (``<log>_compacted/upto=<batch>``); reads combine the newest base with
only the later batches, which partition pruning picks out, so read cost
stays bounded by the key count plus a few batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlake import schemas
from offerlake.sources.tables import stream_parquet

VALUES = ["click_rows", "clicks", "convs", "revenue"]
BATCH = "batch_id"


def fact_stream(spark: SparkSession, click_source: str, conversion_source: str,
                keys: list[str], max_files_per_trigger: int | None = None,
                smart_only: bool = False) -> DataFrame:
    """Both fact streams stacked as ``keys + VALUES`` rows."""
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    clicks = stream_parquet(spark, click_source, schemas.CLICK_COUNTS, max_files_per_trigger)
    convs = stream_parquet(spark, conversion_source, schemas.CONVERSIONS, max_files_per_trigger)
    if smart_only:
        clicks = clicks.where(F.col("smart_offer_id") > 0)
        convs = convs.where(F.col("smart_offer_id") > 0)
    return (clicks.select(*keys, one.alias("click_rows"), "clicks", zero.alias("convs"),
                          F.lit(0.0).alias("revenue"))
            .unionByName(convs.select(*keys, zero.alias("click_rows"), zero.alias("clicks"),
                                      one.alias("convs"), "revenue")))


def running_totals(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Streaming all-time sums of the value columns per key."""
    return facts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in VALUES])


def append_changes(batch: DataFrame, batch_id: int, log_dir: str,
                   partition_by: list[str] | None = None) -> None:
    """Write one batch's changed totals into the log, replacing a replay."""
    (batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), BATCH).parquet(log_dir))


def start_totals(totals: DataFrame, log_dir: str, checkpoint_dir: str,
                 available_now: bool = True, processing_time: str = "1 minute",
                 after_batch: Callable[[DataFrame, int], None] | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 partition_by: list[str] | None = None,
                 compact_every: int | None = 100,
                 keys: list[str] | None = None,
                 values: list[str] = VALUES) -> StreamingQuery:
    """Start the totals stream; ``after_batch`` runs once a batch is logged.

    With ``keys`` given, the log is compacted every ``compact_every`` batches
    to the latest ``values`` of each key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = prepare(batch) if prepare else batch
        append_changes(changed, batch_id, log_dir, partition_by)
        if keys and compact_every and batch_id % compact_every == compact_every - 1:
            compact_log(totals.sparkSession, log_dir, keys, batch_id, values, partition_by)
        if after_batch is not None:
            after_batch(changed, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def _compacted(log_dir: str) -> str:
    return f"{log_dir}_compacted"


def _newest_base(spark: SparkSession, log_dir: str,
                 before: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest compacted base (older than batch ``before``, if given) and
    the batch it covers; ``(None, -1)`` if there is none."""
    try:
        bases = spark.read.parquet(_compacted(log_dir))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None, -1
        raise
    if before is not None:
        bases = bases.where(F.col("upto") < before)
    upto = bases.select(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return bases.where(F.col("upto") == upto).drop("upto"), int(upto)


def _latest(spark: SparkSession, log_dir: str, keys: list[str], values: list[str],
            upto: int | None = None) -> DataFrame:
    base, base_upto = _newest_base(spark, log_dir, before=upto)
    log = spark.read.parquet(log_dir).where(F.col(BATCH) > base_upto)
    if upto is not None:
        log = log.where(F.col(BATCH) <= upto)
    rows = log.select(*keys, *values, F.col(BATCH).cast("long").alias(BATCH))
    if base is not None:
        rows = base.select(*keys, *values, F.lit(base_upto).cast("long").alias(BATCH)).unionByName(rows)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("t"))
    return latest.select(*keys, *[F.col(f"t.{v}").alias(v) for v in values])


def compact_log(spark: SparkSession, log_dir: str, keys: list[str], upto: int,
                values: list[str] = VALUES, partition_by: list[str] | None = None) -> None:
    """Write the latest row per key as of batch ``upto`` as a compacted base.

    Rewriting the same ``upto`` (a replayed batch) replaces it with equal rows.
    """
    latest = _latest(spark, log_dir, keys, values, upto=upto)
    if partition_by:
        latest = latest.hint("rebalance", *[F.col(c) for c in partition_by])
    latest.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(f"{_compacted(log_dir)}/upto={upto}")


def latest_totals(spark: SparkSession, log_dir: str, keys: list[str],
                  values: list[str] = VALUES) -> DataFrame:
    """Current totals: the row of the latest batch for every key."""
    return _latest(spark, log_dir, keys, values)
