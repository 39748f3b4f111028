"""Do ranks foretell earnings? Members are ranked from what was known each
morning, and that day's traffic is measured per category.

All facts shrink to one row per offer and day before anything looks back in
time, so a window holds at most one row for each day of an offer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from offerlake.functions import rules
from offerlake.functions.time import local_day
from offerlake.sources.tables import read_table

FACTS = ["click_rows", "clicks", "convs", "revenue"]


def _per_day(clicks: DataFrame, conversions: DataFrame, click_day: str, conversion_day: str) -> DataFrame:
    """Facts per offer and the local day of the given times."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = clicks.select("offer_id", local_day(click_day).alias("day"), one.alias("click_rows"), "clicks",
                         zero.alias("convs"), F.lit(0.0).alias("revenue")).unionByName(
        conversions.select("offer_id", local_day(conversion_day).alias("day"), zero.alias("click_rows"),
                           zero.alias("clicks"), one.alias("convs"), "revenue"))
    return rows.groupBy("offer_id", "day").agg(*[F.sum(c).alias(c) for c in FACTS])


def backtest_ranks(memberships: DataFrame, arrivals: DataFrame, conversions: DataFrame) -> DataFrame:
    """``day, category, offers, clicks, convs, revenue, weight`` of members' traffic.

    A member's category on a day comes from the facts that had arrived before
    that day began, ``unranked`` if no click row had. The day's traffic is what
    happened on it, whenever it arrived. Repeated facts count each time.
    """
    known = _per_day(arrivals, conversions, "loaded_at", "received_at")
    traffic = _per_day(arrivals, conversions, "stat_hour", "created_at")
    days = known.select("offer_id", "day", F.struct(*FACTS).alias("known")).unionByName(
        traffic.select("offer_id", "day", F.struct(*FACTS).alias("traffic")), allowMissingColumns=True)
    days = (days.groupBy("offer_id", "day").agg(F.max("known").alias("known"), F.max("traffic").alias("traffic"))
            .join(memberships.select("offer_id"), "offer_id", "left_semi"))
    before = W.partitionBy("offer_id").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    sums = {c: F.sum(f"known.{c}").over(before) for c in ("click_rows", "clicks", "convs")}
    ranked = days.select("day", "traffic", *[s.alias(c) for c, s in sums.items()]).where("traffic is not null")
    category = F.when(F.col("click_rows") > 0, rules.category("convs", "clicks")).otherwise("unranked")
    return (ranked.groupBy("day", category.alias("category"))
            .agg(F.count(F.lit(1)).alias("offers"), *[F.sum(f"traffic.{c}").alias(c) for c in FACTS[1:]])
            .withColumn("weight", rules.weight("revenue", "clicks")))


def rank_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's traffic per category that members had that morning."""
    return backtest_ranks(read_table(spark, base_dir, "memberships"), read_table(spark, base_dir, "click_arrivals"),
                          read_table(spark, base_dir, "conversions"))


# -- reference SQL (DuckDB) ---------------------------------------------------

RANK_BACKTEST_JOB_SQL = """
WITH f AS (
  SELECT offer_id, CAST(stat_hour + INTERVAL 3 HOUR AS DATE) AS day, CAST(loaded_at + INTERVAL 3 HOUR AS DATE) AS known,
         1 AS click_rows, clicks, 0 AS convs, 0.0 AS revenue FROM click_arrivals
  UNION ALL
  SELECT offer_id, CAST(created_at + INTERVAL 3 HOUR AS DATE), CAST(received_at + INTERVAL 3 HOUR AS DATE),
         0, 0, 1, revenue FROM conversions),
m AS (SELECT * FROM f WHERE offer_id IN (SELECT offer_id FROM memberships)),
t AS (SELECT offer_id, day, SUM(clicks) AS clicks, SUM(convs) AS convs, SUM(revenue) AS revenue FROM m GROUP BY 1, 2),
a AS (SELECT offer_id, known, SUM(click_rows) AS click_rows, SUM(clicks) AS clicks, SUM(convs) AS convs FROM m GROUP BY 1, 2),
k AS (SELECT t.offer_id, t.day, SUM(a.click_rows) AS click_rows, SUM(a.clicks) AS clicks, SUM(a.convs) AS convs
      FROM t JOIN a ON a.offer_id = t.offer_id AND a.known < t.day GROUP BY 1, 2),
c AS (SELECT t.*, CASE WHEN COALESCE(k.click_rows, 0) = 0 THEN 'unranked' WHEN k.convs > 0 THEN 'good'
                       WHEN k.clicks > 10000 THEN 'wait' ELSE 'new' END AS category
      FROM t LEFT JOIN k ON k.offer_id = t.offer_id AND k.day = t.day)
SELECT day, category, COUNT(*) AS offers, CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(convs) AS BIGINT) AS convs,
       SUM(revenue) AS revenue, CASE WHEN SUM(clicks) > 0 THEN SUM(revenue) / SUM(clicks) * 100000 END AS weight
FROM c GROUP BY 1, 2
"""
