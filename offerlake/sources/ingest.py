"""Loading raw fact files into date-partitioned stores, with a quarantine.

Files are picked up by Structured Streaming's file source, whose checkpoint
records every file already taken, so a rerun (or a restart after a crash)
never loads a file twice. Each micro-batch is split into accepted and
rejected rows and both are written with dynamic partition overwrite into
partitions keyed by the batch id: replaying a batch rewrites exactly the
same partitions instead of appending twice. The same functions serve a
one-off load (``available_now=True``) and a long-running stream.

Validation is a column expression giving the first failed rule's reason
(NULL for a good row), so accepted and rejected rows together always hold
every input row exactly once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas
from offerlake.functions import clicks as C
from offerlake.functions.time import local_day
from offerlake.sources.postbacks import PARSED_COLUMNS, json_object, parse_postbacks
from offerlake.sources.tables import stream_parquet

BATCH = "batch_id"


def any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def first_failure(*rules: tuple[Column, str]) -> Column:
    """Reason of the first rule whose condition holds, else NULL."""
    expr = None
    for condition, reason in rules:
        cond = F.coalesce(condition, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def click_count_problem() -> Column:
    cols = [f.name for f in schemas.CLICK_COUNTS.fields]
    return first_failure(
        (any_null(cols), "null column"),
        ((F.col("offer_id") < 0) | (F.col("smart_offer_id") < 0) | (F.col("publisher_id") < 0),
         "negative id"),
        ((F.col("offer_id") == 0) | (F.col("publisher_id") == 0), "zero offer or publisher id"),
        (F.col("clicks") < 0, "negative clicks"),
    )


def conversion_problem() -> Column:
    cols = [f.name for f in schemas.CONVERSIONS.fields]
    return first_failure(
        (any_null(cols), "null column"),
        (F.col("transaction_id").rlike(r"^\s*$"), "empty transaction id"),
        ((F.col("offer_id") <= 0) | (F.col("publisher_id") <= 0), "offer or publisher id not positive"),
        (F.col("smart_offer_id") < 0, "negative smart offer id"),
        (F.col("received_at") < F.col("created_at"), "received before created"),
    )


def click_log_problem() -> Column:
    cols = [f.name for f in schemas.CLICK_LOG.fields]
    return first_failure(
        (any_null(cols), "null column"),
        (~C.is_usable_click_id("id"), "unusable click id"),
    )


def _write_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def run_ingest(stream: DataFrame, problem: Column, shape: Callable[[DataFrame], DataFrame],
               day: Column | None, store_dir: str, checkpoint_dir: str, available_now: bool = True,
               processing_time: str = "1 minute", day_column: str = "day"):
    """Split a stream into accepted and quarantined rows, batch by batch.

    ``shape`` turns accepted rows into the stored form; accepted rows are
    partitioned by ``day_column``, computed as ``day`` unless ``day`` is None
    (then the column already exists). Returns the started query.
    """
    accepted_dir, rejected_dir = f"{store_dir}/accepted", f"{store_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("reason", problem)
        if day is not None:
            flagged = flagged.withColumn(day_column, day)
        flagged = flagged.persist()
        try:
            good = shape(flagged.where(F.col("reason").isNull())).withColumn(BATCH, F.lit(batch_id))
            bad = flagged.where(F.col("reason").isNotNull()).withColumn(BATCH, F.lit(batch_id))
            _write_batch(good, accepted_dir, [day_column, BATCH])
            _write_batch(bad, rejected_dir, [BATCH])
        finally:
            flagged.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_store(spark: SparkSession, store_dir: str, columns: list[str] | T.StructType,
               part: str = "accepted") -> DataFrame:
    """Rows of an ingest store (accepted or quarantine) in the given columns.

    With a schema instead of names, a store without a single row reads as empty.
    """
    if isinstance(columns, T.StructType):
        return spark.read.schema(columns).parquet(f"{store_dir}/{part}").select(*columns.names)
    return spark.read.parquet(f"{store_dir}/{part}").select(*columns)


def latest_day(spark: SparkSession, store_dir: str, day_column: str = "day") -> dt.date | None:
    """Latest day with an accepted row, None if there is none.

    Days are folders, and only a day with rows has files, so the files are listed but not read.
    """
    files = spark.read.format("binaryFile").load(f"{store_dir}/accepted")
    return files.select(F.max(day_column)).first()[0] if day_column in files.columns else None


def read_quarantine(spark: SparkSession, store_dir: str, schema: T.StructType) -> DataFrame:
    """Rejected rows of an ingest store (``schema`` is the input's) with their
    ``reason`` and ``batch_id``; empty, not an error, when nothing was rejected."""
    declared = T.StructType(schema.fields + [T.StructField("reason", T.StringType()),
                                             T.StructField(BATCH, T.LongType())])
    return spark.read.schema(declared).parquet(f"{store_dir}/quarantine")


def _columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def ingest_click_count_files(spark: SparkSession, source: str, store_dir: str, checkpoint_dir: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    """Load click-count files; accepted rows partitioned by the UTC date of the hour."""
    stream = stream_parquet(spark, source, schemas.CLICK_COUNTS, max_files_per_trigger)
    return run_ingest(stream, click_count_problem(), lambda df: df.drop("reason"),
                      local_day("stat_hour", 0), store_dir, checkpoint_dir, available_now)


def ingest_conversion_files(spark: SparkSession, source: str, store_dir: str, checkpoint_dir: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Load conversion files; accepted rows partitioned by the UTC date of arrival."""
    stream = stream_parquet(spark, source, schemas.CONVERSIONS, max_files_per_trigger)
    return run_ingest(stream, conversion_problem(), lambda df: df.drop("reason"),
                      local_day("received_at", 0), store_dir, checkpoint_dir, available_now)


def ingest_click_log_files(spark: SparkSession, source: str, store_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Load individual clicks with canonical ids, partitioned by ``click_date``.

    The accepted folder reads as the ``click_log`` table itself, and a filter
    on ``click_date`` prunes whole partitions.
    """
    stream = stream_parquet(spark, source, schemas.CLICK_LOG, max_files_per_trigger)

    def shape(df: DataFrame) -> DataFrame:
        return df.drop("reason").withColumn("id", C.canonical_click_id("id"))

    return run_ingest(stream, click_log_problem(), shape, None, store_dir,
                      checkpoint_dir, available_now, day_column="click_date")


def ingest_postback_files(spark: SparkSession, source: str, store_dir: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Parse stored postback bodies; non-objects go to the quarantine with their id."""
    stream = stream_parquet(spark, source, schemas.POSTBACKS, max_files_per_trigger)

    def shape(df: DataFrame) -> DataFrame:
        return parse_postbacks(df, keep=["day"]).select(*PARSED_COLUMNS, "day")

    problem = first_failure(
        (F.col("id").isNull(), "null id"),
        (json_object("data").isNull(), "body is not a JSON object"),
    )
    return run_ingest(stream, problem, shape, local_day("created_at", 0), store_dir,
                      checkpoint_dir, available_now)


CLICK_COUNT_COLUMNS = _columns(schemas.CLICK_COUNTS)
CONVERSION_COLUMNS = _columns(schemas.CONVERSIONS)
CLICK_LOG_COLUMNS = _columns(schemas.CLICK_LOG)
