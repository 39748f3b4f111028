"""Closes each publisher's days while clicks and conversions stream in.

A local day closes a while after it ends. What has arrived by then is the day's
report; whatever arrives later is a correction, dated by the day it arrives on.
Both are published once and never change: a report when both sources have gone
past the day's close, a day's corrections when both have gone past its end.

Sums that are not yet final are the state. Every micro-batch reads the state
that the batch before it wrote and writes its own, so a batch that runs again
after a stop replaces its own output and no row counts twice. Spark's watermark
would drop a row that comes after its group was published; here it becomes a
correction of the day that the sources have reached.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlake import schemas
from offerlake.functions.time import local_day
from offerlake.session import ensure_checkpoint_dir, new_run_dir
from offerlake.settings import LOCAL_OFFSET_HOURS
from offerlake.sources.tables import stream_parquet, table_path

KEY = ["local_day", "publisher_id", "correction", "booked_on"]
SUMS = ["clicks", "convs", "revenue"]
REPORT = "local_day date, publisher_id long, correction boolean, booked_on date, clicks long, convs long, revenue double"
CLOCK = "clicks_until timestamp, conversions_until timestamp"


def _end_of(day: Column | str, grace_hours: float = 0) -> Column:
    """Epoch second at which a local day ends, plus a grace period."""
    return (F.unix_date(day) + 1) * 86400 + int((grace_hours - LOCAL_OFFSET_HOURS) * 3600)


def _final_at(grace_hours: float) -> Column:
    return F.when(F.col("correction"), _end_of("booked_on")).otherwise(_end_of("local_day", grace_hours))


def dated_sums(facts: DataFrame, grace_hours: float) -> DataFrame:
    """Sums of ``facts`` per day, publisher and booking, with each source's latest arrival.

    ``facts`` holds ``source, happened_at, arrived_at, publisher_id`` and the
    values; repeated rows count each time.
    """
    day, arrived = local_day("happened_at"), F.col("arrived_at")
    dated = (facts.withColumn("local_day", day)
             .withColumn("correction", F.unix_seconds(arrived) >= _end_of("local_day", grace_hours))
             .withColumn("booked_on", F.when(F.col("correction"), local_day(arrived))
                         .otherwise(F.date_add("local_day", 1))))
    return dated.groupBy(*KEY).agg(
        *[F.sum(c).alias(c) for c in SUMS],
        F.max(F.when(F.col("source") == "clicks", arrived)).alias("clicks_until"),
        F.max(F.when(F.col("source") == "conversions", arrived)).alias("conversions_until"))


def _stream(spark: SparkSession, arrivals: str, conversions: str, max_files: int | None) -> DataFrame:
    zero = F.lit(0).cast("long")
    clicks = stream_parquet(spark, arrivals, schemas.CLICK_ARRIVALS, max_files).select(
        F.lit("clicks").alias("source"), F.col("stat_hour").alias("happened_at"), F.col("loaded_at").alias("arrived_at"),
        "publisher_id", "clicks", zero.alias("convs"), F.lit(0.0).alias("revenue"))
    convs = stream_parquet(spark, conversions, schemas.CONVERSIONS, max_files).select(
        F.lit("conversions").alias("source"), F.col("created_at").alias("happened_at"),
        F.col("received_at").alias("arrived_at"), "publisher_id", zero.alias("clicks"),
        F.lit(1).cast("long").alias("convs"), "revenue")
    return clicks.unionByName(convs)


def _least(times: list[dt.datetime | None]) -> dt.datetime | None:
    return None if None in times else min(times)


def start_day_close(spark: SparkSession, arrivals: str, conversions: str, out_dir: str, grace_hours: float = 6,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish closed days and their corrections under ``out_dir/published``.

    Files should be added about in order of arrival. ``out_dir`` keeps the
    stream's state; starting again with the same folder resumes it.
    """
    def part(name: str, batch_id: int) -> str:
        return f"{out_dir}/{name}/batch_id={batch_id}"

    def write(df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(part(name, batch_id))

    def close(batch: DataFrame, batch_id: int) -> None:
        write(dated_sums(batch, grace_hours), "incoming", batch_id)
        new = spark.read.parquet(part("incoming", batch_id))
        still_open, before = spark.createDataFrame([], REPORT), [None, None]
        if batch_id:
            still_open = spark.read.schema(REPORT).parquet(part("open", batch_id - 1))
            before = list(spark.read.schema(CLOCK).parquet(part("clock", batch_id - 1)).first())
        reached = list(new.agg(F.max("clicks_until"), F.max("conversions_until")).first())
        clock = [max(filter(None, pair), default=None) for pair in zip(before, reached)]
        write(spark.createDataFrame([tuple(clock)], CLOCK), "clock", batch_id)

        published_until, now = F.lit(_least(before)).cast("timestamp"), F.lit(_least(clock)).cast("timestamp")
        # Of a group that is already out, nothing may change: what comes now is a correction.
        missed = F.coalesce(_final_at(grace_hours) <= F.unix_seconds(published_until), F.lit(False))
        new = new.withColumn("missed", missed).select(
            "local_day", "publisher_id", (F.col("correction") | F.col("missed")).alias("correction"),
            F.when(F.col("missed"), local_day(published_until)).otherwise(F.col("booked_on")).alias("booked_on"), *SUMS)
        sums = still_open.unionByName(new).groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in SUMS])
        final = F.coalesce(_final_at(grace_hours) <= F.unix_seconds(now), F.lit(False))
        write(sums.where(final), "published", batch_id)
        write(sums.where(~final), "open", batch_id)

    writer = (_stream(spark, arrivals, conversions, max_files_per_trigger).writeStream.foreachBatch(close)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def published_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports and corrections that are final."""
    return spark.read.schema(REPORT).parquet(f"{out_dir}/published").select(*KEY, *SUMS)


def open_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sums so far of days, and of days' corrections, that may still grow."""
    states = spark.read.schema(f"{REPORT}, batch_id int").parquet(f"{out_dir}/open")
    last = spark.read.schema(f"{CLOCK}, batch_id int").parquet(f"{out_dir}/clock").select(F.max("batch_id")).scalar()
    return states.where(F.col("batch_id") == last).select(*KEY, *SUMS)


def stream_day_close_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each publisher's closed days, later corrections, and what is still open once every file is in."""
    ensure_checkpoint_dir(spark)
    out = new_run_dir(spark, "day-close")
    start_day_close(spark, table_path(base_dir, "click_arrivals"), table_path(base_dir, "conversions"),
                    out).awaitTermination()
    return published_days(spark, out).unionByName(open_days(spark, out))


# -- reference SQL (DuckDB) ---------------------------------------------------

STREAM_DAY_CLOSE_JOB_SQL = """
WITH f AS (
  SELECT CAST(stat_hour + INTERVAL 3 HOUR AS DATE) AS local_day, loaded_at AS arrived_at, publisher_id,
         clicks, 0 AS convs, 0.0 AS revenue FROM click_arrivals
  UNION ALL
  SELECT CAST(created_at + INTERVAL 3 HOUR AS DATE), received_at, publisher_id, 0, 1, revenue FROM conversions),
d AS (SELECT *, arrived_at >= CAST(local_day AS TIMESTAMP) + INTERVAL 27 HOUR AS correction FROM f)
SELECT local_day, publisher_id, correction,
       CASE WHEN correction THEN CAST(arrived_at + INTERVAL 3 HOUR AS DATE)
            ELSE CAST(local_day + INTERVAL 1 DAY AS DATE) END AS booked_on,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(convs) AS BIGINT) AS convs, SUM(revenue) AS revenue
FROM d GROUP BY 1, 2, 3, 4
"""
