"""Streaming jobs that keep totals, pair statistics, rankings, hourly
clicks and synthetic conversions current as fact files arrive.

Each ``start_*`` function starts a query and returns it; a long-running
deployment passes ``available_now=False`` and a processing-time trigger. The
``(spark, base_dir)`` functions run the same query with an ``availableNow``
trigger in a fresh folder under the shared root, wait until every file
present is consumed (which is also what a restarted stream does), and return
the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerlake.functions import rules
from offerlake.plans.ranking import OFFER_RANKING_SQL, apply_ranking, score_offers
from offerlake.plans.synthetic import (SMART_PUBLISHER_STATS_SQL, not_yet_emitted, pick_clicks,
                                      resolve_as_of, shape_records)
from offerlake.functions.records import postback_body
from offerlake.session import ensure_checkpoint_dir, new_run_dir
from offerlake.settings import CLICK_INTERVAL
from offerlake.sources.tables import read_parquet, read_table, stream_parquet, table_path
from offerlake import schemas
from offerlake.streaming import totals as TOT

OFFER_KEYS = ["offer_id", "smart_offer_id", "publisher_id"]
RECORD_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("affiliate_id", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("raw", T.StringType()),
])
LOGGED_RECORD_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [
    T.StructField("as_of", T.DateType()), T.StructField("batch_id", T.LongType())])
PAIR = ["smart_offer_id", "publisher_id"]


def _sources(base_dir: str) -> tuple[str, str]:
    return table_path(base_dir, "click_counts"), table_path(base_dir, "conversions")


def _run(spark: SparkSession, name: str) -> str:
    ensure_checkpoint_dir(spark)
    return new_run_dir(spark, name)


# -- all-time totals per (offer, smart offer, publisher) ------------------------

def start_offer_totals(spark: SparkSession, click_source: str, conversion_source: str,
                       out_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       compact_every: int = 100) -> StreamingQuery:
    facts = TOT.fact_stream(spark, click_source, conversion_source, OFFER_KEYS,
                            max_files_per_trigger)
    return TOT.start_totals(TOT.running_totals(facts, OFFER_KEYS), f"{out_dir}/totals",
                            f"{out_dir}/checkpoint", available_now, compact_every=compact_every,
                            keys=OFFER_KEYS)


def offer_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return TOT.latest_totals(spark, f"{out_dir}/totals", OFFER_KEYS)


def stream_offer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running all-time totals per offer, smart offer and publisher."""
    out = _run(spark, "stream-offer-totals")
    start_offer_totals(spark, *_sources(base_dir), out).awaitTermination()
    return offer_totals_table(spark, out)


# -- pair statistics --------------------------------------------------------------

def start_pair_totals(spark: SparkSession, click_source: str, conversion_source: str,
                      out_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    facts = TOT.fact_stream(spark, click_source, conversion_source, PAIR,
                            max_files_per_trigger, smart_only=True)
    return TOT.start_totals(TOT.running_totals(facts, PAIR), f"{out_dir}/totals",
                            f"{out_dir}/checkpoint", available_now, keys=PAIR)


def pair_stats_table(spark: SparkSession, out_dir: str,
                     interval: int = CLICK_INTERVAL) -> DataFrame:
    """Current pair statistics: pairs above one interval with the due flag."""
    t = TOT.latest_totals(spark, f"{out_dir}/totals", PAIR)
    return (t.where(F.col("clicks") > interval)
            .select(*PAIR, "clicks", "convs", rules.is_due("clicks", "convs").alias("due")))


def stream_pair_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair click and conversion totals with the due flag, kept by a stream."""
    out = _run(spark, "stream-pair-stats")
    start_pair_totals(spark, *_sources(base_dir), out).awaitTermination()
    return pair_stats_table(spark, out)


# -- offer ranking ------------------------------------------------------------------

def offer_ranking_table(spark: SparkSession, out_dir: str, memberships: DataFrame) -> DataFrame:
    t = TOT.latest_totals(spark, f"{out_dir}/totals", ["offer_id"])
    stats = (t.where(F.col("click_rows") > 0)
             .join(memberships.select("offer_id"), "offer_id", "left_semi")
             .select("offer_id", "clicks", "convs", "revenue"))
    return score_offers(stats)


def start_offer_ranking(spark: SparkSession, click_source: str, conversion_source: str,
                        memberships: DataFrame, out_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-offer totals; after each batch the ranked memberships are rewritten
    into ``<out_dir>/memberships/batch_id=<n>`` (a replay replaces its own)."""
    facts = TOT.fact_stream(spark, click_source, conversion_source, ["offer_id"],
                            max_files_per_trigger)

    def rerank(_: DataFrame, batch_id: int) -> None:
        ranked = apply_ranking(memberships, offer_ranking_table(spark, out_dir, memberships))
        TOT.append_changes(ranked, batch_id, f"{out_dir}/memberships")

    return TOT.start_totals(TOT.running_totals(facts, ["offer_id"]), f"{out_dir}/totals",
                            f"{out_dir}/checkpoint", available_now, after_batch=rerank,
                            keys=["offer_id"])


def ranked_memberships_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Memberships as rewritten after the latest batch."""
    log = spark.read.parquet(f"{out_dir}/memberships")
    last = log.select(F.max(TOT.BATCH)).scalar()
    return log.where(F.col(TOT.BATCH) == last).drop(TOT.BATCH)


def stream_offer_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member offers' weight and category kept current by a stream."""
    out = _run(spark, "stream-offer-ranking")
    memberships = read_table(spark, base_dir, "memberships")
    start_offer_ranking(spark, *_sources(base_dir), memberships, out).awaitTermination()
    return offer_ranking_table(spark, out, memberships)


# -- hourly clicks per smart offer -------------------------------------------------

HOUR_KEYS = ["stat_hour", "smart_offer_id", "publisher_id"]


def _day_key(col: str = "stat_hour"):
    """Days since the epoch (UTC): a partition key no session time zone changes."""
    return F.floor(F.unix_seconds(col) / F.lit(86400)).alias("day_key")


def start_hourly_clicks(spark: SparkSession, click_source: str, out_dir: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        writers: int = 16, compact_every: int = 100) -> StreamingQuery:
    """Click totals per (hour, smart offer, publisher) in state; after each
    batch the days holding touched hours are recomputed and rewritten in the
    hourly table (partitioned by UTC day, dynamic overwrite), however old the
    hour is. Nearly all new rows belong to one day, so ``writers`` tasks share
    each day of a batch."""
    clicks = stream_parquet(spark, click_source, schemas.CLICK_COUNTS, max_files_per_trigger)
    totals = clicks.groupBy(*HOUR_KEYS).agg(F.sum("clicks").alias("clicks"))
    log_dir, hourly_dir = f"{out_dir}/totals", f"{out_dir}/hourly"
    day_keys = [*HOUR_KEYS, "day_key"]

    def rewrite_hours(_: DataFrame, batch_id: int) -> None:
        # Days come from the partition just written; the batch is not computed again.
        touched = (spark.read.parquet(log_dir).where(F.col(TOT.BATCH) == batch_id)
                   .select("day_key").distinct())
        latest = TOT.latest_totals(spark, log_dir, day_keys, ["clicks"]).join(touched, "day_key", "left_semi")
        hours = (latest.groupBy("day_key", "stat_hour", "smart_offer_id")
                 .agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("publishers")))
        (hours.hint("rebalance", F.col("day_key")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day_key").parquet(hourly_dir))

    def prepare(batch: DataFrame) -> DataFrame:
        # A few files per touched day and batch instead of one per task and day.
        share = F.pmod(F.xxhash64(*HOUR_KEYS), F.lit(writers))
        return batch.withColumn("day_key", _day_key()).repartition("day_key", share)

    return TOT.start_totals(totals, log_dir, f"{out_dir}/checkpoint", available_now,
                            after_batch=rewrite_hours, prepare=prepare, partition_by=["day_key"],
                            compact_every=compact_every, keys=day_keys, values=["clicks"])


def stream_hourly_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly clicks and publishers per smart offer, kept by a stream."""
    out = _run(spark, "stream-hourly-clicks")
    start_hourly_clicks(spark, table_path(base_dir, "click_counts"), out).awaitTermination()
    return spark.read.parquet(f"{out}/hourly").select("stat_hour", "smart_offer_id", "clicks",
                                                      "publishers")


# -- synthetic conversions as pairs become due --------------------------------------

def start_synthetic_conversions(spark: SparkSession, click_source: str, conversion_source: str,
                                click_log_source: str, out_dir: str,
                                as_of: dt.date | str | None = None, available_now: bool = True,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """After each batch, due pairs get a synthetic record built from a usable
    click of ``as_of``, unless the pair already has one for that day. A pair
    without such a click waits: it is tried again in each later batch. The click
    log is read anew in each batch, so later clicks and days are seen.
    Records land in ``<out_dir>/postbacks/batch_id=<n>``."""
    facts = TOT.fact_stream(spark, click_source, conversion_source, PAIR,
                            max_files_per_trigger, smart_only=True)
    emitted_dir = f"{out_dir}/postbacks"

    # An empty append creates the folder, so the first batch can read it.
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(emitted_dir)

    def emit(_: DataFrame, batch_id: int) -> None:
        pairs = TOT.latest_totals(spark, f"{out_dir}/totals", PAIR)
        due = pairs.where((F.col("clicks") > CLICK_INTERVAL) & rules.is_due("clicks", "convs"))
        click_log = read_parquet(spark, [click_log_source], schemas.CLICK_LOG)
        day = resolve_as_of(click_log, as_of)
        records = shape_records(pick_clicks(due, click_log, as_of))
        earlier = (spark.read.schema(LOGGED_RECORD_SCHEMA).parquet(emitted_dir)
                   .where(F.col(TOT.BATCH) < batch_id))
        body = postback_body()
        rows = (not_yet_emitted(records, earlier, day)
                .select("uuid", "transaction_id", "offer_id", "affiliate_id",
                        body.alias("data"), body.alias("raw"), day.alias("as_of")))
        TOT.append_changes(rows, batch_id, emitted_dir)

    return TOT.start_totals(TOT.running_totals(facts, PAIR), f"{out_dir}/totals",
                            f"{out_dir}/checkpoint", available_now, after_batch=emit, keys=PAIR)


def stream_synthetic_conversions(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Synthetic postbacks emitted while the fact stream makes pairs due."""
    out = _run(spark, "stream-synthetic")
    start_synthetic_conversions(spark, *_sources(base_dir), table_path(base_dir, "click_log"), out, as_of).awaitTermination()
    return spark.read.schema(LOGGED_RECORD_SCHEMA).parquet(f"{out}/postbacks").select(
        *RECORD_SCHEMA.fieldNames())


# -- reference SQL (DuckDB) ---------------------------------------------------

STREAM_OFFER_TOTALS_SQL = """
WITH f AS (SELECT offer_id, smart_offer_id, publisher_id, 1 AS click_rows, clicks, 0 AS convs,
                  0.0 AS revenue FROM click_counts
           UNION ALL
           SELECT offer_id, smart_offer_id, publisher_id, 0, 0, 1, revenue FROM conversions)
SELECT offer_id, smart_offer_id, publisher_id, CAST(SUM(click_rows) AS BIGINT) AS click_rows,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(convs) AS BIGINT) AS convs,
       SUM(revenue) AS revenue
FROM f GROUP BY offer_id, smart_offer_id, publisher_id
"""

STREAM_HOURLY_CLICKS_SQL = """
SELECT stat_hour, smart_offer_id, CAST(SUM(clicks) AS BIGINT) AS clicks,
       COUNT(DISTINCT publisher_id) AS publishers
FROM click_counts GROUP BY stat_hour, smart_offer_id
"""

# The streamed pair statistics and ranking end equal to their batch forms.
STREAM_PAIR_STATS_SQL = SMART_PUBLISHER_STATS_SQL
STREAM_OFFER_RANKING_SQL = OFFER_RANKING_SQL
