"""Reports that put clicks in order of time: what they led to, and bursts of them.

Busy publishers and pairs are no problem: the click before a conversion is looked up
through :func:`~offerlake.operators.asof.latest_before`, which spreads busy keys over hours,
and bursts of busy publishers are put together from one row per publisher and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from offerlake.operators.asof import latest_before
from offerlake.operators.busy import BUSY_ROWS, busy_keys
from offerlake.sources.tables import read_table

TRAFFIC = ["offer_id", "smart_offer_id", "publisher_id"]


def match_clicks(conversions: DataFrame, click_log: DataFrame) -> DataFrame:
    """Each conversion row with the latest click of its offer, smart offer and
    publisher at or before it; of clicks at the same time, the smallest id."""
    # The least of these is the latest click; one without a time comes after all others.
    order = F.struct(F.col("click_time").isNull().alias("undated"), (-F.unix_micros("click_time")).alias("age"), "id")
    clicks = click_log.select(*TRAFFIC, F.col("click_time").alias("at"), order.alias("click"))
    asked = conversions.drop("revenue").withColumn("at", F.col("created_at"))
    click_time = F.timestamp_micros(-F.col("click.age"))
    waited = F.floor((F.unix_micros("created_at") + F.col("click.age")) / 1_000_000)
    return latest_before(asked, clicks, TRAFFIC, "at", "click", least=True).select(
        "transaction_id", *TRAFFIC, "created_at", "received_at", F.col("click.id").alias("click_id"),
        click_time.alias("click_time"), waited.cast("long").alias("seconds"))


def find_bursts(click_log: DataFrame, gap_seconds: int = 60, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """``publisher_id, started_at, ended_at, clicks, offers`` of every longest
    run of two or more clicks of a publisher that come at most a gap apart.

    Rows equal in every column are one click. Runs mix all offers and go on
    across midnight. Only publishers with more than ``busy_rows`` rows have
    their clicks dealt to several tasks.
    """
    gap = gap_seconds * 1_000_000
    click_log = click_log.where("publisher_id is not null and click_time is not null")
    busy = F.broadcast(busy_keys(click_log, ["publisher_id"], busy_rows))
    others = click_log.join(busy, "publisher_id", "left_anti")
    return (_runs_by_publisher(others, gap)
            .unionByName(_runs_by_stretch(click_log.join(busy, "publisher_id", "left_semi"), gap))
            .where("clicks > 1"))


def _runs_by_publisher(click_log: DataFrame, gap: int) -> DataFrame:
    """Runs of clicks, with all clicks of a publisher in one task."""
    rest = ["click_time", "id", "smart_offer_id", "click_date"]
    same_offer = W.partitionBy("publisher_id", "offer_id").orderBy(*rest)
    clicks = (click_log.repartition("publisher_id").withColumn("before", F.lag(F.struct(*rest)).over(same_offer))
              .where(~F.col("before").eqNullSafe(F.struct(*rest)))
              .select("publisher_id", "click_time", F.col("before.click_time").alias("offer_before")))
    in_order = W.partitionBy("publisher_id").orderBy("click_time")
    waited = F.unix_micros("click_time") - F.unix_micros(F.lag("click_time").over(in_order))
    # An offer is new to a run if its click before this one came before the run.
    new_offer = F.coalesce(F.col("offer_before") < F.col("started_at"), F.lit(True))
    last_clicks = (clicks.withColumn("start", F.when(F.coalesce(waited > gap, F.lit(True)), F.col("click_time")))
                   .withColumn("started_at", F.max("start").over(in_order))
                   .withColumn("next_start", F.lead("started_at").over(in_order))
                   .withColumn("clicks", F.count(F.lit(1)).over(in_order))
                   .withColumn("offers", F.count_if(new_offer).over(in_order))
                   .where(~F.col("next_start").eqNullSafe(F.col("started_at"))))
    # Both counts go on from run to run; a run's own share is what they grew by.
    own = [(F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in ("clicks", "offers")]
    return last_clicks.select("publisher_id", "started_at", F.col("click_time").alias("ended_at"), *own)


def _runs_by_stretch(click_log: DataFrame, gap: int) -> DataFrame:
    """The same runs for busy publishers. Clicks in one stretch of time no longer than the gap
    are in one run, so only such stretches are put in order, however many clicks they hold."""
    stretch = F.floor(F.unix_micros("click_time") / F.lit(max(gap, 1))).alias("stretch")
    clicks = click_log.distinct().groupBy("publisher_id", stretch, "offer_id").agg(
        F.min("click_time").alias("first"), F.max("click_time").alias("last"), F.count(F.lit(1)).alias("clicks"))
    in_order = W.partitionBy("publisher_id").orderBy("stretch")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = (clicks.groupBy("publisher_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("start", F.when(F.coalesce(waited > gap, F.lit(True)), F.col("first")))
              .select("publisher_id", "stretch", F.max("start").over(in_order).alias("started_at")))
    return (clicks.join(starts, ["publisher_id", "stretch"])
            .groupBy("publisher_id", "started_at", "offer_id").agg(F.max("last").alias("last"), F.sum("clicks").alias("clicks"))
            .groupBy("publisher_id", "started_at").agg(
                F.max("last").alias("ended_at"), F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("offers")))


# -- entry points over a folder of tables ------------------------------------

def conversion_click_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversion with the click that most likely led to it."""
    return match_clicks(read_table(spark, base_dir, "conversions"), read_table(spark, base_dir, "click_log"))


def click_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of clicks of one publisher that come at most a minute apart."""
    return find_bursts(read_table(spark, base_dir, "click_log"))


# -- reference SQL (DuckDB) ---------------------------------------------------

CONVERSION_CLICK_MATCH_SQL = """
WITH v AS (SELECT *, ROW_NUMBER() OVER () AS n FROM conversions),
m AS (SELECT v.n, c.id, c.click_time, ROW_NUMBER() OVER (PARTITION BY v.n ORDER BY c.click_time DESC, c.id) AS place
      FROM v JOIN click_log c ON c.offer_id = v.offer_id AND c.smart_offer_id = v.smart_offer_id
        AND c.publisher_id = v.publisher_id AND c.click_time <= v.created_at)
SELECT transaction_id, offer_id, smart_offer_id, publisher_id, created_at, received_at, m.id AS click_id, m.click_time,
       CAST(FLOOR((epoch_us(created_at) - epoch_us(m.click_time)) / 1000000.0) AS BIGINT) AS seconds
FROM v LEFT JOIN m ON m.n = v.n AND m.place = 1
"""

CLICK_BURSTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_log),
p AS (SELECT *, LAG(click_time) OVER (PARTITION BY publisher_id ORDER BY click_time) AS previous FROM c),
s AS (SELECT *, CASE WHEN previous IS NULL OR epoch_us(click_time) - epoch_us(previous) > 60000000 THEN 1 ELSE 0 END
             AS starts FROM p),
b AS (SELECT *, SUM(starts) OVER (PARTITION BY publisher_id ORDER BY click_time) AS burst FROM s)
SELECT publisher_id, MIN(click_time) AS started_at, MAX(click_time) AS ended_at, COUNT(*) AS clicks,
       COUNT(DISTINCT offer_id) AS offers
FROM b GROUP BY publisher_id, burst HAVING COUNT(*) > 1
"""
